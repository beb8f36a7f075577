"""Flat-file targets and sources: delimited and fixed-width text.

Options mirror a flat-file definition of the export (delimiter, quote,
escape, null text, header rows to skip, code page). Reading skips the
header line of every file and keeps line breaks inside quoted texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows after which a delimited file is closed and another begun.
ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class DelimitedOptions:
    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    null_text: str = "*"
    header: bool = True
    encoding: str = "UTF-8"

    def spark_options(self) -> dict[str, str]:
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.escape,
            "nullValue": self.null_text,
            "header": str(self.header).lower(),
            "encoding": self.encoding,
            # Keep values exactly: blanks and tabs around text are data.
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
            "dateFormat": "yyyy-MM-dd",
            "mode": "FAILFAST",
        }


def write_delimited(df: DataFrame, path: str, options: DelimitedOptions = DelimitedOptions()) -> str:
    """Write ``df`` as delimited text files (one per task), each with a header line."""
    # Empty strings are written quoted ("") so that they read back as empty, not null.
    df.write.mode("errorifexists").options(**options.spark_options(), maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: str,
                   options: DelimitedOptions = DelimitedOptions()) -> DataFrame:
    """Read delimited files with a declared schema, skipping each file's header line."""
    # A file with line breaks inside texts is read by one task, so files are kept small when written.
    return spark.read.options(**options.spark_options(), multiLine="true").schema(schema).csv(path)


def read_delimited_after(spark: SparkSession, path: str, schema: str, skip_rows: int | None = 0,
                         options: DelimitedOptions = DelimitedOptions()) -> DataFrame:
    """Read delimited files whose first ``skip_rows`` lines are free text.

    Exactly these lines of every file are skipped, whatever quotes and
    delimiters they hold; None and 0 skip nothing. ``options.header`` has no
    effect. Files are split for reading, also inside quoted line breaks.
    Blank lines between records are passed over, as Spark does. Quotes inside
    texts must be escaped, and the encoding must use the same byte as ASCII
    for line feeds.
    """
    record = F.regexp_replace("record", "\r$", "")
    parsed = F.from_csv(record, schema, {**options.spark_options(), "header": "false"})
    return _records(spark, path, skip_rows or 0, options).where(record != "").select(parsed.alias("row")).select("row.*")


def _records(spark: SparkSession, path: str, skip_rows: int, options: DelimitedOptions) -> DataFrame:
    """One row per record: lines put together where a quoted text holds line breaks.

    A block is the part of a file that one task reads. A first pass counts the
    lines of every block, and those of them with an odd number of quotes, which
    begin or end a text with line breaks. From these follow how many lines of a
    block are still to be skipped and how many odd lines lie before any line.
    Only the lines from one odd line to the next are gathered; all others are
    records as they stand.
    """
    value = F.col("value") if options.encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), options.encoding)
    escaped = "" if options.escape == options.quote else f"\\Q{options.escape}\\E.|"
    quotes = F.length(F.regexp_replace("value", f"{escaped}[^\\Q{options.quote}\\E]", ""))
    block = ["file", "start", "size"]
    lines = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_block_length").alias("size"),
            F.monotonically_increasing_id().alias("place"),
            value.alias("value"),
        )
        .withColumn("odd", F.when(F.contains("value", F.lit(options.quote)), quotes % 2).otherwise(0))
    )
    in_block = Window.partitionBy(*block).orderBy("place")
    numbered = lines.withColumn("line", F.row_number().over(in_block))

    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    blocks = lines.groupBy(*block).agg(
        F.count("*").alias("lines"),
        F.sum("odd").alias("quotes"),
    )
    blocks = blocks.withColumn("skipped", F.greatest(F.lit(0), F.least(F.lit(skip_rows) - before("lines"), "lines")))
    if skip_rows:
        first = numbered.where(F.col("line") <= skip_rows).select(*block, "line", "odd")
        free_text = first.join(blocks, block).where("line <= skipped").groupBy(*block).agg(F.sum("odd").alias("free_quotes"))
        blocks = blocks.join(free_text, block, "left").withColumn("quotes", F.col("quotes") - F.coalesce("free_quotes", F.lit(0)))
    blocks = blocks.select(*block, "skipped", before("quotes").alias("odd_before"))

    # Both passes must cut the files alike; a block that the first one lacks is an error.
    known = F.when(F.col("skipped").isNull(), F.raise_error(F.lit("a file was split in another way on its second reading"))).otherwise(F.col("skipped"))
    so_far = F.coalesce(F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = (
        numbered.join(blocks, block, "left")
        .where(F.col("line") > known)
        .withColumn("odd_before", F.col("odd_before") + so_far)
    )
    whole = (F.col("odd_before") % 2 == 0) & (F.col("odd") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("start", "line", "value")))
    gathered = rows.where(~whole).groupBy("file", F.floor(F.col("odd_before") / 2)).agg(
        F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("record")
    )
    return rows.where(whole).select(F.col("value").alias("record")).unionByName(gathered.select("record"))


@dataclass(frozen=True)
class FixedField:
    name: str
    width: int
    # Spark type the field is read back as.
    dtype: str = "string"
    # datetime pattern for timestamps (rendered in the session zone, UTC).
    pattern: str | None = None


def write_fixed_width(df: DataFrame, path: str, fields: list[FixedField]) -> str:
    """Write fixed-width lines: each field right-padded with blanks (or cut) to its width.

    A null is written as all blanks. Widths count characters.
    """
    parts = []
    for f in fields:
        value = F.date_format(F.col(f.name), f.pattern) if f.pattern else F.col(f.name).cast("string")
        parts.append(F.rpad(F.coalesce(value, F.lit("")), f.width, " "))
    df.select(F.concat(*parts).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_fixed_width(spark: SparkSession, path: str, fields: list[FixedField]) -> DataFrame:
    """Read fixed-width lines by position; trailing blanks trimmed, all-blank fields null."""
    lines = spark.read.text(path)
    cols, pos = [], 1
    for f in fields:
        raw = F.rtrim(F.substring(F.col("value"), pos, f.width))
        text = F.when(raw != "", raw)
        if f.pattern:
            value = F.to_timestamp(text, f.pattern)
        else:
            value = text.cast(f.dtype)
        cols.append(value.alias(f.name))
        pos += f.width
    return lines.select(cols)
