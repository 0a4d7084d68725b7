"""Exact duplicates, found by naming blocks of text with integers.

Texts are cut into blocks of a fixed size.  Sorting the blocks that occur more
than once gives each an integer name.  Names of neighbouring blocks are then
paired, and the pairs sorted and named in turn, until every text has one name.
Equal names mean equal texts: no step relies on a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import spread_join, stored

BLOCK_BYTES = 8192


def _named(groups: DataFrame, *key: str) -> DataFrame:
    """Integer names, in sort order, for the keys that occur at least twice.

    Keys are sorted by a hash first: Spark picks the bounds of sorted partitions from a
    sample on the driver, and long keys would fill it.  Each key still has its own name.
    """
    order = F.xxhash64(*key)
    shared = groups.filter("occurrences > 1").repartitionByRange(order).sortWithinPartitions(order, *key)
    return stored(shared.withColumn("name", F.monotonically_increasing_id()).drop("occurrences"), "names")


def _whole(value: str) -> F.Column:
    """A value, for texts that consist of one block or pair only."""
    return F.when(F.col("n") == 1, F.col(value))


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """One row per block: doc_id, text digest, number of blocks n, position i and the bytes."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    n = F.greatest(F.ceil(F.octet_length("text") / size), F.lit(1))
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", "text", F.sha2("text", 256).alias("sha"), n.alias("n"))
    return rows.select(
        "doc_id", "sha", "n",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.substring("text", i * size + 1, F.lit(size)))).alias("i", "block"),
    )


def copies(docs: DataFrame, block_size: int = BLOCK_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns a row per row of `docs`: doc_id, keep_id (the largest doc_id of the
    group), group_size, kept (whether doc_id is keep_id) and text_sha256.  A null
    text counts as empty; empty texts are equal.  Rows without a doc_id belong to
    groups, and are kept only if no row of their group has one.  Rows that repeat
    a doc_id and its text count as members each and share their verdict.
    """
    blocks = _blocks(docs, block_size)
    groups = blocks.groupBy("block").agg(
        F.count("*").alias("occurrences"), F.max(_whole("doc_id")).alias("keep_id"), F.count(_whole("n")).alias("group_size")
    )
    names = _named(groups, "block")
    state = stored(blocks.join(names, "block", "left").drop("block").withColumn("copies", F.lit(1).cast("long")), "blocks")
    done = [state.filter("n = 1")]
    state = state.filter("n > 1")
    while not state.isEmpty():
        state = _pair_up(state)
        done.append(state.filter("n = 1"))
        state = state.filter("n > 1")
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
    keep_id = F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(F.col("name").isNull(), 1).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _pair_up(state: DataFrame) -> DataFrame:
    """Name the pairs of neighbouring names; half as many rows remain per text.

    A text with a part that occurs nowhere else has no copy; its names stay null.
    """
    even, last = F.col("i") % 2 == 0, F.col("i") == F.col("n") - 1
    pairs = (
        state.groupBy("doc_id", "sha", "n", (F.col("i") / 2).cast("int").alias("half"))
        .agg(
            F.max(F.when(even, F.col("name"))).alias("a"),
            F.max(F.when(~even, F.col("name")).when(last, -1)).alias("b"),
            F.sum(F.when(even, F.col("copies"))).alias("copies"),
        )
        .select("doc_id", "sha", F.ceil(F.col("n") / 2).alias("n"), F.col("half").alias("i"), "a", "b", "copies")
    )
    groups = pairs.filter("a is not null and b is not null").groupBy("a", "b").agg(
        F.sum("copies").alias("occurrences"), F.max(_whole("doc_id")).alias("keep_id"), F.sum(_whole("copies")).alias("group_size")
    )
    named = spread_join(pairs, _named(groups, "a", "b"), ["a", "b"])
    return stored(named.drop("a", "b"), "pairs")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without exact copies: of equal texts, the largest doc_id stays.

    Rows without a doc_id all stay, since no verdict can name them.  A doc_id with
    several texts stays whole if one of them is kept; rows that repeat a doc_id and
    its text become one.
    """
    verdicts = copies(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept"))
    verdicts = stored(verdicts.filter("doc_id is not null and (n > 1 or not kept)"), "verdicts")
    repeated = verdicts.filter("kept").select("doc_id")
    rest = docs.join(verdicts.select("doc_id"), "doc_id", "left_anti")
    if not repeated.isEmpty():
        rest = rest.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return rest.select(*docs.columns)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact-duplicate groups of all documents, with the document that stays."""
    return copies(spark.read.parquet(f"{tables}/documents.parquet"))
