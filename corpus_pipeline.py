"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and works on all that the one before it
kept.  All but the last return the columns of the documents table.  Stages that
need Python set the session's size of the batches sent there to a few megabytes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import exact_copies, host_quality, near_copies, packing, repeated_passages
from candlewick.llm.stored import small_batches, stored_alone
from candlewick.llm.word_encoder import tokenizer_file

#: Shingles in common, in hundredths of all shingles of two documents, from which training keeps only one of them.
SIMILAR_SHARE = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing host."""
    small_batches(spark)
    return host_quality.drop_poor(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of exact copies, keep the largest doc_id."""
    return exact_copies.drop_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates, keep the smallest doc_id."""
    small_batches(spark)
    return near_copies.drop_near_copies(docs, SIMILAR_SHARE)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    small_batches(spark)
    return repeated_passages.drop_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    small_batches(spark)
    return packing.pack(docs, tokenizer_file(packing.WORD_FILE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_similar_texts),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it, and only that stays."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_alone(partial(stage, spark, docs, tables), name.replace(" ", "-"))
    return docs
