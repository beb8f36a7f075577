"""SQL and expression texts of the old warehouse tools, run by Spark as they stand.

Spark reads the texts itself. Before that, words outside quotes and comments
are exchanged where the old name means something else in Spark or nothing at
all; functions that have no counterpart are SQL functions of the session.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from dimflow.functions.mapping import DATE_MASK_TOKENS

# Quoted texts and comments, parameters, words, blanks, then single characters.
_PIECES = re.compile(r"'(?:[^']|'')*'|\"[^\"]*\"|--[^\n]*|/\*.*?\*/|\$\$\w+|\w+|\s+|.", re.S)

# Old function name -> name to call in Spark. IIF(c, a, b) is DECODE(TRUE, c, a, b):
# its last argument may be absent, and it is taken when c is null.
FUNCTION_NAMES = {
    "IIF": "decode",
    "INDEX": "instr",
    "REG_REPLACE": "regexp_replace",
    "REG_EXTRACT": "old_reg_extract",
    "TO_CHAR": "old_to_char",
    "TO_DATE": "old_to_date",
    "DATE_DIFF": "old_date_diff",
    "CHARACTER_LENGTH": "char_length",
}

# Words for the time of the run, and the type that each has.
RUN_TIME_WORDS = {"SYSDATE": "timestamp_ntz", "SESSSTARTTIME": "timestamp_ntz", "CURRENT_TIMESTAMP": "timestamp_ntz", "CURRENT_DATE": "date"}

# Words that end a QUALIFY condition when they stand outside its brackets.
_AFTER_QUALIFY = {"ORDER", "LIMIT", "UNION", "INTERSECT", "EXCEPT", "MINUS", ";"}


def _mask_sql(mask: str) -> str:
    """SQL that turns an old date mask into a Spark pattern.

    Every token becomes one private character first, so that what stands for
    an earlier token is never read as a later one; other letters are quoted.
    """
    for i, (token, _) in enumerate(DATE_MASK_TOKENS):
        mask = f"regexp_replace({mask}, '(?i){token}', '{chr(0xE000 + i)}')"
    mask = f"regexp_replace({mask}, '([A-Za-z]+)', '\\'$1\\'')"
    for i, (_, pattern) in enumerate(DATE_MASK_TOKENS):
        mask = f"replace({mask}, '{chr(0xE000 + i)}', '{pattern}')"
    return mask


SESSION_FUNCTIONS = {
    "old_to_char(value TIMESTAMP_NTZ, mask STRING DEFAULT 'MM/DD/YYYY HH24:MI:SS') RETURNS STRING": f"date_format(value, {_mask_sql('mask')})",
    "old_to_date(value STRING, mask STRING DEFAULT 'MM/DD/YYYY HH24:MI:SS') RETURNS TIMESTAMP_NTZ": f"try_to_timestamp(value, {_mask_sql('mask')})",
    "old_reg_extract(value STRING, pattern STRING, part INT DEFAULT 0) RETURNS STRING": "regexp_extract(value, pattern, part)",
    "old_date_diff(later TIMESTAMP_NTZ, earlier TIMESTAMP_NTZ, unit STRING) RETURNS DOUBLE": """CASE
        WHEN upper(unit) IN ('MM', 'MON', 'MONTH') THEN months_between(later, earlier)
        WHEN upper(unit) IN ('Y', 'YY', 'YYY', 'YYYY') THEN months_between(later, earlier) / 12
        ELSE timestampdiff(MICROSECOND, earlier, later) / CASE
            WHEN upper(unit) IN ('D', 'DD', 'DDD', 'DY', 'DAY') THEN 86400000000
            WHEN upper(unit) IN ('HH', 'HH12', 'HH24') THEN 3600000000
            WHEN upper(unit) = 'MI' THEN 60000000 WHEN upper(unit) = 'SS' THEN 1000000 END END""",
}


def add_functions(spark: SparkSession) -> None:
    """Give the session the functions that translated texts call."""
    for signature, body in SESSION_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _next_sign(pieces: list[str], at: int) -> str:
    return next((p for p in pieces[at + 1 :] if not p.isspace()), "")


def translate(text: str, run_time: dt.datetime, parameter: str = ":{}") -> str:
    """An old expression or query in words that Spark knows.

    The time of the run is the same wherever it is named. $$NAME becomes
    ``parameter`` with the name in it, also where the text has quotes around it.
    """
    return "".join(_qualified(_translated(text, run_time, parameter)))


def _translated(text: str, run_time: dt.datetime, parameter: str) -> list[str]:
    pieces = _PIECES.findall(text)
    out, opened = [], False
    for at, piece in enumerate(pieces):
        word = piece.upper()
        before = pieces[at - 1] if at else ""
        if re.fullmatch(r"'?\$\$\w+'?", piece):
            piece = parameter.format(piece.strip("'$"))
        elif before == ".":
            pass  # a column
        elif word in RUN_TIME_WORDS and _next_sign(pieces, at) != ".":
            piece = f"CAST('{run_time.isoformat(sep=' ')}' AS {RUN_TIME_WORDS[word]})"
        elif word in FUNCTION_NAMES and _next_sign(pieces, at) == "(":
            piece = FUNCTION_NAMES[word]
            opened = word == "IIF"
        elif opened and piece == "(":
            piece, opened = "(TRUE, ", False
        out.append(piece)
    return out


def _qualified(pieces: list[str]) -> list[str]:
    """Turn QUALIFY into a filter over the select it belongs to, innermost first."""
    depths, depth = [], 0
    for piece in pieces:
        depth -= piece == ")"
        depths.append(depth)
        depth += piece == "("
    found = [i for i, p in enumerate(pieces) if p.upper() == "QUALIFY"]
    if not found:
        return pieces
    at = max(found, key=lambda i: (depths[i], i))
    level = depths[at]
    end = next((i for i in range(at, len(pieces)) if depths[i] < level or (depths[i] == level and pieces[i].upper() in _AFTER_QUALIFY)), len(pieces))
    start = next(i for i in range(at, -1, -1) if depths[i] == level and pieces[i].upper() == "SELECT")
    source = next(i for i in range(start, at) if depths[i] == level and pieces[i].upper() == "FROM")
    chosen = ["SELECT * EXCEPT (qualifies_) FROM (", *pieces[start:source], ", (", *pieces[at + 1 : end], "\n) AS qualifies_ ", *pieces[source:at], "\n) WHERE qualifies_ "]
    return _qualified(_PIECES.findall("".join([*pieces[:start], *chosen, *pieces[end:]])))


def run_query(spark: SparkSession, text: str, tables: dict[str, DataFrame], run_time: dt.datetime, parameters: dict | None = None) -> DataFrame:
    """Run a query in the old dialect over ``tables``, which it names.

    Besides the functions above it may use QUALIFY, the words for the run time
    and parameters, whose values are bound and never become part of the text.
    """
    add_functions(spark)
    query = translate(text, run_time).strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    named = ", ".join(f"{name} AS (SELECT * FROM {{source_{i}}})" for i, name in enumerate(tables))
    if re.match(r"WITH\b", query, re.I):
        query = "," + query[4:]
    frames = {f"source_{i}": frame for i, frame in enumerate(tables.values())}
    return spark.sql(f"WITH {named} {query}", args=parameters or {}, **frames)
