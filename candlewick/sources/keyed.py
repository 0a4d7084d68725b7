"""Keyed Parquet tables that grow by batches.

``upsert`` writes new rows to a folder of their own; nothing that was written
before is changed or removed.  Readers take, per key, the row with the greatest
ordering value, and the later batch among equals.  A folder counts once Spark
has marked it as complete, so a job that stops halfway loses nothing, and
merging the same rows twice changes nothing.  After ``COMPACT_AFTER`` batches
the current rows are written out once more, and readers start from there; older
folders may then be deleted by whoever runs the table.

Rows that must disappear later are kept as tombstones (a NULL in the column a
reader filters on).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
BATCH = "_batch"
COMPACT_AFTER = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def month_part(ts: Column) -> Column:
    """Partition value yyyymm of a timestamp (an integer, so partition discovery keeps its type)."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def bucket_part(*cols: str, buckets: int = 64) -> Column:
    """Partition value: a hash bucket of the given columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (combined map-side)."""
    cols = [c for c in df.columns if c not in key]
    pick = F.max_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*key).agg(pick.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def batch_folders(spark: SparkSession, path: str) -> list[str]:
    """The complete batches of a table from the last compaction on, oldest first."""
    fs, p = _fs(spark, path)
    names = sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []
    names = [n for n in names if fs.exists(_fs(spark, f"{path}/{n}/_SUCCESS")[1])]
    start = max((i for i, n in enumerate(names) if n.endswith("-all")), default=0)
    return [f"{path}/{n}" for n in names[start:]]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table holds at least one complete batch (possibly without rows)."""
    return bool(batch_folders(spark, path))


def _write_batch(rows: DataFrame, path: str, number: int, ending: str) -> None:
    """Write rows sorted by partition value, so that readers skip the row groups they don't need."""
    numbered = rows.withColumn(BATCH, F.lit(number).cast("bigint"))
    numbered.sortWithinPartitions(PART).write.parquet(f"{path}/{number:08d}-{uuid.uuid4().hex[:12]}{ending}")


def upsert(
    updates: DataFrame,
    path: str,
    key: Sequence[str],
    order: Sequence[str],
    partition: Column,
) -> None:
    """Merge ``updates`` into the table at ``path``; per key the greatest ``order`` wins.

    ``partition`` must follow from the key.  The files' schema remembers key and order.
    """
    spark = updates.sparkSession
    latest = latest_by_key(updates.withColumn(PART, partition), key, order)
    for c in latest.columns:  # all of them: columns may come from another keyed table and bring its roles along
        role = ({"key": list(key).index(c)} if c in key else {}) | ({"order": list(order).index(c)} if c in order else {})
        latest = latest.withMetadata(c, role)
    folders = batch_folders(spark, path)
    number = int(folders[-1].rsplit("/", 1)[-1][:8]) + 1 if folders else 0
    _write_batch(latest, path, number, "")
    if len(folders) + 1 >= COMPACT_AFTER:
        _write_batch(_current(spark, path).drop(BATCH), path, number + 1, "-all")


def _current(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    rows = spark.read.parquet(*batch_folders(spark, path))
    roles = {role: sorted((f.metadata[role], f.name) for f in rows.schema if role in f.metadata) for role in ("key", "order")}
    key, order = ([name for _, name in roles[role]] for role in ("key", "order"))
    fields = {f.name: f.metadata for f in rows.schema}
    if where is not None:
        rows = rows.filter(where)
    current = latest_by_key(rows, key, [*order, BATCH])
    return current.select(*(F.col(c).alias(c, metadata=m) for c, m in fields.items()))


def read_current(spark: SparkSession, path: str, live: str | None = None, where: Column | None = None) -> DataFrame:
    """The current rows of a keyed table, without tombstones if ``live`` names the column that marks them.

    ``where`` is a condition on ``PART`` that is checked while reading.
    """
    df = _current(spark, path, where)
    if live is not None:
        df = df.filter(F.col(live).isNotNull())
    return df.drop(PART, BATCH)
