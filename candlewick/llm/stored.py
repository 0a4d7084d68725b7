"""Intermediate tables in the shared work folder, and joins to small tables."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import new_work_dir

BATCH_BYTES = 4 << 20

#: Folders of the tables stored so far by the `stored_alone` that is under way; those stored outside of one stay.
_made: ContextVar[list[str] | deque[str]] = ContextVar("made", default=deque(maxlen=0))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result that several later steps read, and read it back.

    The files are compressed, survive lost executors and tell the optimizer
    their size, so it broadcasts only what is small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    _made.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what `build` returns, then remove the tables that were stored to build it.

    Nothing else that `build` made from those tables can be read afterwards.
    """
    token = _made.set(made := [])
    try:
        df = build()
    finally:
        _made.reset(token)
    result = stored(df, purpose)
    context = df.sparkSession.sparkContext
    for folder in made:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def small_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Let this session send about `size` bytes to Python at once.

    Spark's default of 64 MiB is held several times over, by the executor and by each Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def spread_join(rows: DataFrame, labels: DataFrame, on: list[str], salts: int = 16) -> DataFrame:
    """Left join to a table of small rows with unique keys, many rows of which may share a key.

    Each label is copied `salts` times and each row looks at one copy, so rows with
    the same key spread over as many tasks.
    """
    copies = labels.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")
    return rows.withColumn("_salt", salt).join(copies, [*on, "_salt"], "left").drop("_salt")
