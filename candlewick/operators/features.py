"""Returns, trailing statistics and the prepared feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import simple_return
from candlewick.operators import series as S
from candlewick.operators.bars import BAR_KEYS, indexed_series
from candlewick.session import chunk_rows


def feature_rows(
    series: DataFrame,
    window: int = 5,
    keys: Sequence[str] = BAR_KEYS,
    time: str = "open_time",
    bucket=None,
) -> DataFrame:
    """Every row of every series with ``returns``, ``rolling_mean`` and ``rolling_std``.

    ``series`` holds ``keys``, ``time`` and ``close`` (missing as NULL).
    ``returns`` is the simple return against the preceding row whatever the
    time gap.  The trailing mean and sample deviation cover this row and the
    ``window - 1`` before it, and are NULL unless all ``window`` closes exist.
    The result keeps ``idx`` (position in the series) and ``_chunk``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = series.sparkSession
    s = indexed_series(series, keys, time, bucket)
    s = S.with_neighbours(s, "idx", chunk_rows(spark), behind=max(window - 1, 1))
    w = S.chunk_window(keys, "idx")
    close = F.col("close")
    s = (
        s.withColumn("returns", simple_return(close, F.lag("close").over(w)))
        .withColumn("rolling_mean", S.full_frame(F.avg, close, w, window))
        .withColumn("rolling_std", S.full_frame(F.stddev_samp, close, w, window))
    )
    return S.own_rows(s)


def prepared_rows(
    series: DataFrame,
    window: int = 5,
    keys: Sequence[str] = BAR_KEYS,
    time: str = "open_time",
    bucket=None,
) -> DataFrame:
    """Rows whose close, returns, trailing mean and deviation all exist.

    Adds ``step``, the 0-based number of the row among the prepared rows of
    its series.  A clean series loses its first ``window - 1`` rows and a
    missing close removes that row and the next ``window - 1``.
    """
    f = feature_rows(series, window, keys, time, bucket)
    f = f.filter(
        F.col("close").isNotNull()
        & F.col("returns").isNotNull()
        & F.col("rolling_mean").isNotNull()
        & F.col("rolling_std").isNotNull()
    )
    out = S.add_row_index(f, keys, ["idx"], S.CHUNK, out="step")
    return out.drop(S.CHUNK, "idx")


def latest_features(prepared: DataFrame, keys: Sequence[str] = BAR_KEYS, time: str = "open_time") -> DataFrame:
    """The last prepared row of each series: as_of, latest_return, rolling_mean, rolling_std."""
    last = F.max_by(
        F.struct(
            F.col(time).alias("as_of"),
            F.col("returns").alias("latest_return"),
            F.col("rolling_mean"),
            F.col("rolling_std"),
        ),
        F.col("step"),
    )
    return prepared.groupBy(*keys).agg(last.alias("_l")).select(*keys, "_l.*")
