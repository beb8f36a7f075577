"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder of tables) and returns the documents that
it keeps, with the columns they came with; the last one adds token ids. A stage
reads what the stage before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import byte_bpe, line_dedup, ngram_join, quality_cascade, source_mix
from dimflow.llm.jobs import share_library
from dimflow.llm.store import stored
from dimflow.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return quality_cascade.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines like an earlier one, and documents of which no word is left."""
    left = line_dedup.dedup_lines(docs).where((F.size("removed") == 0) | F.col("text").rlike(source_mix.WORD))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return ngram_join.keep_one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    return source_mix.take(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace texts by their token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs, ranks).drop("text")
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    share_library(spark)
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus_{name.replace(' ', '_')}")
    return docs
