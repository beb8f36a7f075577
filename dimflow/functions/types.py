"""Declared port and field types to Spark types, and tolerant casts.

The map below is the one the mapping conversion rules prescribe. Names are
matched case-insensitively after trimming blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type name -> Spark type name ('decimal' takes the row's precision and scale).
TYPE_MAP = {
    "string": "string", "nstring": "string", "char": "string", "nchar": "string",
    "varchar": "string", "nvarchar": "string", "text": "string",
    "integer": "int", "int": "int", "smallint": "int",
    "bigint": "bigint",
    "number": "decimal(38,10)",
    "decimal": "decimal",
    "float": "float", "real": "float",
    "double": "double",
    "date/time": "timestamp", "timestamp": "timestamp", "datetime": "timestamp",
    "date": "date",
    "time": "string",
    "binary": "binary",
    "bit": "boolean",
}

NUMERIC_SPARK_TYPES = ("int", "bigint", "float", "double")


def spark_type_name(datatype: Column, precision: Column, scale: Column) -> Column:
    """Spark type name for a declared (datatype, precision, scale), null when unknown."""
    name = F.lower(F.trim(datatype))
    mapped = F.create_map(*[x for k, v in TYPE_MAP.items() for x in (F.lit(k), F.lit(v))])[name]
    decimal = F.when(
        precision.isNotNull() & scale.isNotNull() & (precision <= 38),
        F.format_string("decimal(%d,%d)", precision, scale),
    )
    return F.when(mapped == "decimal", decimal).otherwise(mapped)


def spark_type(datatype: str, precision: int | None = None, scale: int | None = None) -> T.DataType | None:
    """Python-side form of the same map, for building schemas from field lists."""
    name = (datatype or "").strip().lower()
    mapped = TYPE_MAP.get(name)
    if mapped is None:
        return None
    if mapped == "decimal":
        if precision is None or scale is None or precision > 38:
            return None
        return T.DecimalType(precision, scale)
    return T._parse_datatype_string(mapped) if mapped.startswith("decimal(") else {
        "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
        "float": T.FloatType(), "double": T.DoubleType(), "timestamp": T.TimestampType(),
        "date": T.DateType(), "binary": T.BinaryType(), "boolean": T.BooleanType(),
    }[mapped]


def schema_from_fields(fields: list[tuple[str, str, int | None, int | None]]) -> T.StructType:
    """StructType from (name, datatype, precision, scale) tuples; unknown types become string."""
    return T.StructType(
        [T.StructField(n, spark_type(t, p, s) or T.StringType(), True) for n, t, p, s in fields]
    )


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` to ``schema``: columns by name, in the schema's order, cast."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def numeric_text_fits(text: Column, type_name: Column) -> Column:
    """Whether trimmed ``text`` is a plain decimal number whose value fits the Spark type.

    int and bigint take no (non-zero) fraction and must lie inside the type's
    range; decimal(P,S) takes at most P-S integer digits and S fraction digits
    (leading and trailing zeros do not count); float and double take any plain
    number.
    """
    t = F.regexp_replace(text, r"^ +| +$", "")
    shape = t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    int_digits = F.regexp_replace(F.regexp_extract(unsigned, r"^([0-9]*)", 1), "^0+", "")
    frac_digits = F.regexp_replace(F.regexp_extract(unsigned, r"\.([0-9]*)$", 1), "0+$", "")
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.concat(sign, F.when(int_digits == "", F.lit("0")).otherwise(int_digits))
    p = F.regexp_extract(type_name, r"^decimal\((\d+),(\d+)\)$", 1).cast("int")
    s = F.regexp_extract(type_name, r"^decimal\((\d+),(\d+)\)$", 2).cast("int")
    no_fraction = frac_digits == ""
    fits_int = no_fraction & (F.length(int_digits) <= 10) & whole.try_cast("int").isNotNull()
    fits_bigint = no_fraction & (F.length(int_digits) <= 19) & whole.try_cast("bigint").isNotNull()
    fits_decimal = (F.length(int_digits) <= (p - s)) & (F.length(frac_digits) <= s)
    return shape & (
        F.when(type_name == "int", fits_int)
        .when(type_name == "bigint", fits_bigint)
        .when(type_name.startswith("decimal("), fits_decimal)
        .when(type_name.isin("float", "double"), F.lit(True))
        .otherwise(F.lit(False))
    )
