"""Run a mapping from its record in the catalog, without code written for it.

Every step of the record adds to a DataFrame plan, in the order of its
connectors; expression texts are read by Spark itself. A stream of rows holds
the ports of all steps that it passed, as columns named step.port, so that a
step may take ports from several steps side by side.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.dialect import add_functions, run_query, translate
from dimflow.functions.types import spark_type
from dimflow.operators.router import route
from dimflow.operators.sequence import with_sequence
from dimflow.plans.catalog import LiveCatalog

# Column of the results that says what a target does with a row.
ACTION = "row_action"
# Codes of the update strategy and the actions they stand for.
ACTIONS = {"DD_INSERT": "INSERT", "DD_UPDATE": "UPDATE", "DD_DELETE": "DELETE", "DD_REJECT": "REJECT"}
JOIN_TYPES = {"NORMAL JOIN": "inner", "MASTER OUTER JOIN": "left", "DETAIL OUTER JOIN": "right", "FULL OUTER JOIN": "full"}


@dataclass(frozen=True)
class Step:
    name: str
    kind: str
    object_name: str
    attributes: dict[str, str]
    groups: list[Row]
    ports: list[Row]

    def attribute(self, *names: str) -> str:
        """The first of these attributes that is not blank, whatever the case of its name."""
        lower = {k.lower(): (v or "").strip() for k, v in self.attributes.items()}
        return next((lower[n.lower()] for n in names if lower.get(n.lower())), "")

    def port_type(self, port: Row) -> str:
        return (port["port_type"] or "").strip().upper()


@dataclass(frozen=True)
class Mapping:
    steps: dict[str, Step]
    links: list[Row]
    parameters: dict[str, str | None]


def load_mapping(catalog: LiveCatalog, mapping_key: str, parameters: dict[str, str | None] | None = None) -> Mapping:
    """The live record of one mapping; reusable steps take the ports and attributes of their definition.

    Only this mapping's definition comes to the driver, none of its data.
    """
    mine = catalog.instances.where(F.col("mapping_key") == mapping_key).collect()
    if not mine:
        raise ValueError(f"the catalog has no mapping {mapping_key}")
    folder = mine[0]["folder_key"]
    shared = [f"{folder}.{row['trans_name']}" for row in mine if row["reusable"] == "YES"]
    definitions = {row["instance_key"]: row for row in catalog.instances.where(F.col("mapping_key").isNull() & F.col("instance_key").isin(shared)).collect()}
    ports: dict[str, list[Row]] = {}
    keys = [row["instance_key"] for row in mine] + list(definitions)
    for port in catalog.ports().where(F.col("instance_key").isin(keys)).orderBy("ordinal", "port_name").collect():
        ports.setdefault(port["instance_key"], []).append(port)
    steps = {}
    for row in mine:
        shared_key = f"{folder}.{row['trans_name']}"
        definition = definitions.get(shared_key)
        attributes = {a["name"]: a["value"] for source in (definition, row) if source for a in source["attrs"]}
        groups = row["groups"] or (definition["groups"] if definition else [])
        found = ports.get(row["instance_key"]) or (ports.get(shared_key, []) if definition else [])
        steps[row["instance_name"]] = Step(row["instance_name"], row["instance_type"], row["trans_name"], attributes, groups, found)
    links = catalog.connectors().where(F.col("mapping_key") == mapping_key).collect()
    return Mapping(steps, sorted(links), parameters or {})


@dataclass(eq=False)
class Stream:
    """Rows that pass from step to step. Steps that keep every row add their ports to it."""

    rows: DataFrame


class MappingRun:
    """The plan of one mapping over its source and lookup tables."""

    def __init__(self, spark: SparkSession, mapping: Mapping, read: Callable[[str], DataFrame], run_time: dt.datetime):
        self.spark, self.mapping, self.read, self.run_time = spark, mapping, read, run_time
        self.done: dict[str, dict[str | None, Stream]] = {}
        self.open: list[str] = []
        add_functions(spark)

    def targets(self) -> dict[str, DataFrame]:
        """Rows for every target: its fields and what to do with the row."""
        return {name: self._target(step) for name, step in self.mapping.steps.items() if step.kind == "Target Definition"}

    # -- expressions ----------------------------------------------------------
    def _text(self, text: str) -> str:
        """Spark SQL of an expression; parameters become literals that no text can leave."""
        out = translate(text, self.run_time, "`$${}`")
        return re.sub(r"`\$\$(\w+)`", lambda m: self._literal(m[1]), out)

    def _literal(self, name: str) -> str:
        values = {k.lstrip("$").upper(): v for k, v in self.mapping.parameters.items()}
        if name.upper() not in values:
            raise ValueError(f"parameter $${name} has no value")
        value = values[name.upper()]
        return "NULL" if value is None else "decode(unhex('" + value.encode().hex() + "'), 'UTF-8')"

    def _with_lookups(self, rows: DataFrame, text: str) -> tuple[DataFrame, str]:
        """Join the lookups that ``text`` calls and put their results in its place."""
        while call := re.search(r":LKP\.(\w+)\s*\(", text, re.I):
            depth, at, cuts = 1, call.end(), [call.end()]
            for piece in re.findall(r"'(?:[^']|'')*'|.", text[call.end() :], re.S):
                depth += (piece == "(") - (piece == ")")
                if depth == 0:
                    break
                if piece == "," and depth == 1:
                    cuts.append(at + 1)
                at += len(piece)
            given = [text[a:b] for a, b in zip(cuts, [c - 1 for c in cuts[1:]] + [at], strict=True)]
            step = next(s for n, s in self.mapping.steps.items() if n.upper() == call[1].upper())
            inputs = [p["port_name"] for p in step.ports if step.port_type(p).startswith("INPUT")]
            values = {}
            for port, argument in zip(inputs, given, strict=True):
                rows, argument = self._with_lookups(rows, argument)
                values[port] = F.expr(self._text(argument))
            returned = next(p["port_name"] for p in step.ports if "RETURN" in step.port_type(p))
            name = f"called_{len(rows.columns)}"
            rows = self._looked_up(rows, step, values, {returned: name})
            text = text[: call.start()] + name + text[at + 1 :]
        return rows, text

    def _computed(self, rows: DataFrame, step: Step, port: Row) -> DataFrame:
        rows, text = self._with_lookups(rows, port["expression"])
        value = F.expr(self._text(text))
        kind = spark_type(port["datatype"], port["precision"], port["scale"])
        return rows.withColumn(port["port_name"], value if kind is None else value.try_cast(kind))

    # -- streams --------------------------------------------------------------
    def _group_of(self, step: Step, field: str) -> str | None:
        return next((p["group_name"] for p in step.ports if p["port_name"] == field), None) if step.kind == "Router" else None

    def _stream(self, name: str, group: str | None) -> Stream:
        if name in self.open:
            raise ValueError(f"the steps {', '.join(self.open)} feed each other")
        if name not in self.done:
            self.open.append(name)
            step = self.mapping.steps[name]
            method = {"Source Definition": self._source, "Source Qualifier": self._qualifier, "Router": self._router, "Joiner": self._joiner}
            made = method.get(step.kind, self._one_stream)(step)
            self.done[name] = made if isinstance(made, dict) else {None: made}
            self.open.pop()
        return self.done[name][group]

    def _arriving(self, step: Step) -> list[tuple[Stream, DataFrame]]:
        """Streams that enter a step, each with the step's input ports as plain columns.

        All steps before it are planned first, so that a stream has the ports
        of every step that it passes.
        """
        taken: dict[int, tuple[Stream, list[Row]]] = {}
        sequences = []
        for link in self.mapping.links:
            source = self.mapping.steps.get(link["from_instance"])
            if link["to_instance"] == step.name and source:
                if source.kind == "Sequence":
                    sequences.append(link)
                else:
                    stream = self._stream(source.name, self._group_of(source, link["from_field"]))
                    taken.setdefault(id(stream), (stream, []))[1].append(link)
        out = []
        for stream, links in taken.values():
            rows = stream.rows.select("*", *(F.col(f"`{x['from_instance']}.{x['from_field']}`").alias(x["to_field"]) for x in links))
            for link in sequences:
                rows = self._numbered(rows, self.mapping.steps[link["from_instance"]], link)
            out.append((stream, rows))
        return out

    def _numbered(self, rows: DataFrame, sequence: Step, link: Row) -> DataFrame:
        start, step = (int(sequence.attribute(name) or 1) for name in ("Start Value", "Increment By"))
        rows = with_sequence(rows, 0, "sequence_", None, materialize=True)
        ahead = 0 if link["from_field"].upper() == "NEXTVAL" else -1
        return rows.withColumn(link["to_field"], F.lit(start) + (F.col("sequence_") + ahead) * step).drop("sequence_")

    def _leaving(self, step: Step, rows: DataFrame, ports: list[str] | None = None, alone: bool = False) -> DataFrame:
        """Name a step's plain columns step.port; ``alone`` drops those of earlier steps."""
        names = ports or [p["port_name"] for p in step.ports if step.port_type(p) != "LOCAL VARIABLE"]
        has = {c.lower() for c in rows.columns}
        before = [] if alone else [c for c in rows.columns if "." in c and not c.startswith(step.name + ".")]
        kept = [F.col(f"`{c}`") for c in [*before, *(c for c in rows.columns if c == ACTION)]]
        return rows.select(*kept, *(F.col(f"`{n}`").alias(f"{step.name}.{n}") for n in dict.fromkeys(names) if n.lower() in has))

    # -- steps ----------------------------------------------------------------
    def _source(self, step: Step) -> Stream:
        rows = self.read(step.object_name)
        return Stream(self._leaving(step, rows, rows.columns))

    def _qualifier(self, step: Step) -> Stream:
        links = [x for x in self.mapping.links if x["to_instance"] == step.name]
        names = list(dict.fromkeys(x["from_instance"] for x in links))
        tables = {self.mapping.steps[n].object_name: self.read(self.mapping.steps[n].object_name) for n in names}
        ports = {x["to_field"]: x for x in links}
        override = step.attribute("Sql Query")
        if override:
            rows = run_query(self.spark, override, tables, self.run_time, {k.lstrip("$"): v for k, v in self.mapping.parameters.items()})
            # Its columns stand for the connected ports in order.
            order = [p["port_name"] for p in step.ports if p["port_name"] in ports]
            rows = rows.toDF(*order[: len(rows.columns)], *rows.columns[len(order) :])
        else:
            conditions = [F.expr(self._text(t)) for t in (step.attribute("User Defined Join"), step.attribute("Source Filter")) if t]
            if len(tables) > 1 and not step.attribute("User Defined Join"):
                raise ValueError(f"{step.name} reads several tables without a join")
            # Written as a product with conditions, which Spark plans as joins on them.
            rows = reduce(lambda a, b: a.join(b), (frame.alias(name) for name, frame in tables.items()))
            rows = rows.where(reduce(Column.__and__, conditions)) if conditions else rows
            at = lambda x: F.col(f"`{self.mapping.steps[x['from_instance']].object_name}`.`{x['from_field']}`")
            rows = rows.select(*(at(x).alias(port) for port, x in ports.items()))
        if step.attribute("Select Distinct").upper() in ("YES", "1"):
            rows = rows.distinct()
        return Stream(self._leaving(step, rows, list(ports)))

    def _router(self, step: Step) -> dict[str | None, Stream]:
        _, rows = self._only(step)
        conditions = {g["name"]: F.expr(self._text(g["expression"])) for g in sorted(step.groups, key=lambda g: g["order"]) if (g["expression"] or "").strip()}
        default = next((g["name"] for g in step.groups if "DEFAULT" in (g["group_type"] or "").upper()), None)
        inputs = [p["port_name"] for p in step.ports if step.port_type(p) == "INPUT"]
        out = {}
        for name, entered in route(rows, conditions, default).items():
            ports = [p for p in step.ports if step.port_type(p) == "OUTPUT" and p["group_name"] == name]
            source = {p["port_name"]: p["ref_field"] or inputs[i % len(inputs)] for i, p in enumerate(ports)}
            entered = entered.withColumns({port: F.col(f"`{field}`") for port, field in source.items()})
            out[name] = Stream(self._leaving(step, entered, list(source)))
        return out

    def _joiner(self, step: Step) -> Stream:
        """Detail rows with master rows; the master is the side marked so, else the one linked last."""
        sides = [rows for _, rows in self._arriving(step)]
        if len(sides) != 2:
            raise ValueError(f"{step.name} joins {len(sides)} streams")
        master = {p["port_name"] for p in step.ports if "MASTER" in step.port_type(p)}
        place = {p["port_name"]: i for i, p in enumerate(step.ports)}
        own = [[c for c in side.columns if c in place] for side in sides]
        last = lambda i: (bool(master & set(own[i])), min(place[c] for c in own[i]))
        detail, other = sorted((0, 1), key=last)
        condition = F.expr(self._text(step.attribute("Join Condition")))
        how = JOIN_TYPES[(step.attribute("Join Type") or "Normal Join").upper()]
        joined = sides[detail].select(own[detail]).join(sides[other].select(own[other]), condition, how)
        return Stream(self._leaving(step, joined, alone=True))

    def _only(self, step: Step) -> tuple[Stream, DataFrame]:
        arriving = self._arriving(step)
        if len(arriving) != 1:
            raise ValueError(f"{step.name} ({step.kind}) takes rows from {len(arriving)} streams")
        return arriving[0]

    def _one_stream(self, step: Step) -> Stream:
        stream, rows = self._only(step)
        if step.kind == "Expression":
            computed = [p for p in step.ports if (p["expression"] or "").strip() and not step.port_type(p).startswith("INPUT")]
            for port in sorted(computed, key=lambda p: step.port_type(p) != "LOCAL VARIABLE"):
                rows = self._computed(rows, step, port)
        elif step.kind == "Filter":
            rows, text = self._with_lookups(rows, step.attribute("Filter Condition", "Filter"))
            rows = rows.where(self._text(text))
        elif step.kind == "Lookup Procedure":
            inputs = {c: F.col(f"`{c}`") for c in rows.columns if "." not in c and c != ACTION}
            returned = {p["port_name"]: p["port_name"] for p in step.ports if "LOOKUP" in step.port_type(p) and p["port_name"] not in inputs}
            rows = self._looked_up(rows, step, inputs, returned)
        elif step.kind == "Update Strategy":
            code = re.sub(r"\bDD_(INSERT|UPDATE|DELETE|REJECT)\b", lambda m: f"'{ACTIONS[m[0].upper()]}'", step.attribute("Update Strategy Expression"), flags=re.I)
            rows, code = self._with_lookups(rows, code)
            rows = rows.withColumn(ACTION, F.expr(self._text(code)))
        elif step.kind == "Aggregator":
            return Stream(self._leaving(step, self._aggregated(step, rows), alone=True))
        elif step.kind == "Sorter":
            if step.attribute("Distinct").upper() in ("YES", "1"):
                own = [p["port_name"] for p in step.ports if p["port_name"] in rows.columns]
                return Stream(self._leaving(step, rows.select(own).distinct(), alone=True))
        elif step.kind == "Rank":
            rows = self._ranked(step, rows)
        elif step.kind == "Normalizer":
            rows = self._normalised(step, rows)
        else:
            raise ValueError(f"{step.name}: steps of the kind {step.kind} cannot be run")
        rows = self._leaving(step, rows)
        if step.kind not in ("Expression", "Lookup Procedure"):
            return Stream(rows)
        stream.rows = rows
        return stream

    def _looked_up(self, rows: DataFrame, step: Step, inputs: dict[str, Column], returned: dict[str, str]) -> DataFrame:
        """Add the returned lookup columns under new names, from one matching row or null.

        Of several rows that match, the smallest counts, by its columns in order.
        """
        table, override = step.attribute("Lookup table name"), step.attribute("Lookup Sql Override")
        found = run_query(self.spark, override, {table: self.read(table)}, self.run_time) if override else self.read(table)
        tests = re.findall(r"(\w+)\s*(=|<=|>=|<>|!=|<|>)\s*(\w+)", step.attribute("Lookup Condition"))
        columns = {c.lower(): c for c in found.columns}
        named = lambda port: columns.get(port.lower()) or columns[re.sub("(?i)_LKP$|^LKP_", "", port).lower()]
        asked = {f"asked_{i}": inputs[port] for i, (_, _, port) in enumerate(tests)}
        packed = F.struct(*(F.col(f"`{named(port)}`").alias(name) for port, name in returned.items()))
        keys = [F.col(f"`{named(column)}`").alias(f"key_{i}") for i, (column, _, _) in enumerate(tests)]
        lookup = found.select(*keys, packed.alias("found_"))
        rows = rows.withColumns(asked)
        condition = reduce(Column.__and__, (F.expr(f"key_{i} {sign} asked_{i}") for i, (_, sign, _) in enumerate(tests)))
        names = [f"key_{i}" for i in range(len(tests))]
        if all(sign == "=" for _, sign, _ in tests):
            rows = rows.join(lookup.groupBy(*names).agg(F.min("found_").alias("found_")), condition, "left")
        else:  # several keys may match a row
            rows = rows.withColumn("row_", F.monotonically_increasing_id()).checkpoint()
            best = rows.select("row_", *asked).join(lookup, condition).groupBy("row_").agg(F.min("found_").alias("found_"))
            rows = rows.join(best, "row_", "left").drop("row_")
        rows = rows.withColumns({name: F.col(f"found_.`{name}`") for name in returned.values()})
        return rows.drop("found_", *names, *asked)

    def _aggregated(self, step: Step, rows: DataFrame) -> DataFrame:
        """Ports that pass through are the group; a record does not say more about it."""
        outputs = [p for p in step.ports if (p["expression"] or "").strip() and "OUTPUT" in step.port_type(p)]
        for port in (p for p in step.ports if step.port_type(p) == "LOCAL VARIABLE"):
            rows = self._computed(rows, step, port)
        group = [p["port_name"] for p in step.ports if step.port_type(p) == "INPUT/OUTPUT" and p not in outputs and p["port_name"] in rows.columns]
        values = []
        for port in outputs:
            kind, value = spark_type(port["datatype"], port["precision"], port["scale"]), F.expr(self._text(port["expression"]))
            values.append((value if kind is None else value.try_cast(kind)).alias(port["port_name"]))
        return rows.groupBy(*group).agg(*values) if values else rows.select(group).distinct()

    def _ranked(self, step: Step, rows: DataFrame) -> DataFrame:
        """The first rows by the port that the attribute 'Rank Port' names, else by the first port."""
        by = F.col(f"`{step.attribute('Rank Port') or step.ports[0]['port_name']}`")
        order = by.asc_nulls_last() if step.attribute("Top/Bottom").upper() == "BOTTOM" else by.desc_nulls_last()
        first = rows.orderBy(order).limit(int(step.attribute("Number Of Ranks") or 1))
        return first.withColumn("RANKINDEX", F.row_number().over(Window.orderBy(order)))

    def _normalised(self, step: Step, rows: DataFrame) -> DataFrame:
        """One row per occurrence of the ports NAME_in1, NAME_in2, ...; GCID_NAME is its number."""
        repeated: dict[str, list[str]] = {}
        for port in (p["port_name"] for p in step.ports):
            if match := re.fullmatch(r"(.+)_in(\d+)", port, re.I):
                repeated.setdefault(match[1], []).append(port)
        if not repeated:
            return rows
        times = max(len(ports) for ports in repeated.values())
        value = lambda ports, i: F.col(f"`{ports[i]}`") if i < len(ports) else F.lit(None)
        each = [
            F.struct(*(value(p, i).alias(name) for name, p in repeated.items()), *(F.lit(i + 1).alias(f"GCID_{name}") for name in repeated))
            for i in range(times)
        ]
        kept = [F.col(f"`{c}`") for c in rows.columns]
        return rows.select(*kept, F.inline(F.array(*each)))

    def _target(self, step: Step) -> DataFrame:
        arriving = []
        for _, rows in self._arriving(step):
            rows = rows if ACTION in rows.columns else rows.withColumn(ACTION, F.lit("INSERT"))
            arriving.append(rows.select(*(F.col(f"`{c}`") for c in rows.columns if "." not in c)))
        if not arriving:
            raise ValueError(f"nothing enters the target {step.name}")
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), arriving)


def run_mapping(
    spark: SparkSession,
    mapping: Mapping,
    read: Callable[[str], DataFrame],
    run_time: dt.datetime,
) -> dict[str, DataFrame]:
    """Rows that a mapping sends to each of its targets, by the target's name in it.

    ``read`` gives the table of a source or lookup name. Each result has the
    connected fields and row_action: INSERT, UPDATE, DELETE or REJECT. Rows
    are inserts where no update strategy says otherwise. The load itself is
    the caller's, as are the keys that it matches.
    """
    return MappingRun(spark, mapping, read, run_time).targets()
