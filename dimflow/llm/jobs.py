"""Jobs over a folder of Parquet tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import dimflow
from dimflow.llm import byte_bpe, decontaminate, html_text, lexical_search, line_dedup, ngram_join, quality_cascade, source_mix, vector_search, warc_archive
from dimflow.session import job_dir, new_run_id
from dimflow.sources.tables import table_path


def share_library(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where this process did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(dimflow.__file__)))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(table_path(tables, name))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its near-duplicate class and number of links."""
    return ngram_join.near_duplicates(_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return vector_search.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_cascade.score(_table(spark, tables, "documents"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 1, 2, 3 in turn."""
    mixed = source_mix.mix(_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, tables, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record."""
    folder = job_dir(spark, "warc", new_run_id())
    warc_archive.write(_table(spark, tables, "pages"), folder)
    return warc_archive.resolve(warc_archive.read(spark, folder))


def text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract(_table(spark, tables, "pages"))


def dedup_document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat or resemble an earlier one."""
    return line_dedup.dedup_lines(_table(spark, tables, "documents")).select("doc_id", "text", "removed")


def rank_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    return lexical_search.rank(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark."""
    found = decontaminate.find_overlaps(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.passages",
    )
