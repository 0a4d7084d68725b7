"""Order-dependent work on series, split so that a long series runs in many tasks.

A *series* is the set of rows sharing ``keys`` (for bars: symbol and
interval), in the order of an order column.  Partitioning a window by the
series keys alone would send a whole series to one task, and one series may
hold a large share of all rows.  Instead:

1. ``add_row_index`` numbers the rows of every series 0..n-1 with a two-level
   prefix sum: rows are counted per (series, bucket), where a bucket is a
   coarse, order-preserving slice (e.g. a time range); the small table of
   counts gets a running total per series; each row adds its rank inside its
   bucket.  No task ever sees a whole series.
2. ``with_neighbours`` cuts each series into chunks of ``chunk`` consecutive
   rows and copies the last ``behind`` rows of every chunk into the next one
   (and the first ``ahead`` rows into the previous one), so trailing frames
   and lags of bounded length can be computed inside a chunk exactly.
3. ``running`` computes running "last non-NULL" or "max" values per chunk and
   adds the carry of the earlier chunks from a small per-chunk summary.

All three are plain Spark windows, aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timefmt import interval_seconds, ntz_micros
from candlewick.session import materialize

CHUNK = "_chunk"
ROLE = "_role"  # 0 own row, 1 copy of an earlier row, 2 copy of a later row

# Bars per index bucket: bounds the rows any one task numbers at once.
BARS_PER_BUCKET = 4096


def time_bucket(ts: Column, step_seconds: Column | int, per_bucket: int = BARS_PER_BUCKET) -> Column:
    """Order-preserving bucket of a timestamp: ``per_bucket`` steps of ``step_seconds`` each."""
    step = step_seconds if isinstance(step_seconds, Column) else F.lit(step_seconds)
    span = F.coalesce(step, F.lit(1)).cast("bigint") * F.lit(per_bucket * 1_000_000)
    return F.floor(ntz_micros(ts) / span).cast("bigint")


def interval_bucket(ts: Column, interval: Column) -> Column:
    """Bucket sized to a bar interval column; unknown intervals use one-second steps."""
    return time_bucket(ts, interval_seconds(interval))


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def add_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column | str,
    out: str = "idx",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its series.

    ``order`` must be unique within a series, and ``bucket`` must not
    decrease along ``order`` (a coarser version of it).
    """
    keys = list(keys)
    bcol = "_bucket"
    b = materialize(df.withColumn(bcol, F.col(bucket) if isinstance(bucket, str) else bucket))
    counts = b.groupBy(*keys, bcol).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, bcol, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset")
    )
    inner = Window.partitionBy(*keys, bcol).orderBy(*_cols(order))
    return (
        b.join(offsets, [*keys, bcol])
        .withColumn(out, F.col("_offset") + F.row_number().over(inner) - F.lit(1))
        .drop(bcol, "_offset")
    )


def with_neighbours(df: DataFrame, idx: str, chunk: int, behind: int, ahead: int = 0) -> DataFrame:
    """Assign rows to chunks of ``chunk`` consecutive indices, with copied neighbours.

    Adds ``_chunk`` and ``_role``.  Own rows have role 0.  The last ``behind``
    rows of a chunk are also copied into the next chunk (role 1) and the
    first ``ahead`` rows into the previous chunk (role 2).  A window
    partitioned by (keys, _chunk) and ordered by ``idx`` then sees every
    own row's ``behind`` predecessors and ``ahead`` successors.  The chunk
    is widened to the neighbourhood when it is shorter.
    """
    chunk = max(chunk, behind, ahead, 1)
    i = F.col(idx)
    c = F.floor(i / F.lit(chunk)).cast("bigint")
    pos = i - c * F.lit(chunk)
    own = F.struct(c.alias("c"), F.lit(0).alias("r"))
    back = F.when(pos >= F.lit(chunk - behind), F.struct((c + 1).alias("c"), F.lit(1).alias("r")))
    fwd = F.when((pos < F.lit(ahead)) & (c > 0), F.struct((c - 1).alias("c"), F.lit(2).alias("r")))
    copies = F.filter(F.array(own, back, fwd), lambda x: x.isNotNull())
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn(CHUNK, F.col("_copy.c"))
        .withColumn(ROLE, F.col("_copy.r"))
        .drop("_copy")
    )


def assign_chunks(df: DataFrame, idx: str, chunk: int) -> DataFrame:
    """Add ``_chunk``: chunks of ``chunk`` consecutive indices, no copied neighbours."""
    return df.withColumn(CHUNK, F.floor(F.col(idx) / F.lit(max(chunk, 1))).cast("bigint"))


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the neighbour copies added by ``with_neighbours``."""
    return df.filter(F.col(ROLE) == 0).drop(ROLE)


def chunk_window(keys: Sequence[str], idx: str) -> Window:
    """The window of one chunk of a series, in index order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(idx)


def frame(w: Window, n: int) -> Window:
    """This row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def full_frame(agg, col: Column, w: Window, n: int) -> Column:
    """``agg`` over the trailing ``n`` rows, NULL unless all ``n`` rows hold a value."""
    f = frame(w, n)
    return F.when(F.count(col).over(f) == F.lit(n), agg(col).over(f))


def running(
    df: DataFrame,
    keys: Sequence[str],
    idx: str,
    value: str,
    out: str,
    how: str = "last",
) -> DataFrame:
    """Running 'last non-NULL' or 'max' of ``value`` along each series.

    ``df`` must carry ``_chunk`` (without neighbour copies).  Each chunk scans
    its own rows; a per-chunk summary, scanned per series, supplies the value
    carried in from earlier chunks.
    """
    keys = list(keys)
    w = chunk_window(keys, idx).rowsBetween(Window.unboundedPreceding, 0)
    if how == "last":
        local = F.last(value, ignorenulls=True).over(w)
        summ_agg = F.max_by(F.col("_local"), F.col(idx))
    elif how == "max":
        local = F.max(value).over(w)
        summ_agg = F.max(F.col(value))
    else:
        raise ValueError(how)
    scanned = materialize(df.withColumn("_local", local))
    summ = scanned.groupBy(*keys, CHUNK).agg(summ_agg.alias("_summ"))
    prev = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry_expr = (
        F.last("_summ", ignorenulls=True).over(prev) if how == "last" else F.max("_summ").over(prev)
    )
    carry = summ.select(*keys, CHUNK, carry_expr.alias("_carry"))
    combined = (
        F.coalesce(F.col("_local"), F.col("_carry"))
        if how == "last"
        else F.greatest(F.col("_local"), F.col("_carry"))
    )
    return scanned.join(carry, [*keys, CHUNK]).withColumn(out, combined).drop("_local", "_carry")


def product_before(df: DataFrame, keys: Sequence[str], idx: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the product of ``value`` over all earlier rows of the series, 1 on the first.

    ``df`` must carry ``_chunk`` (without neighbour copies), as for ``running``.
    """
    keys = list(keys)
    earlier = chunk_window(keys, idx).rowsBetween(Window.unboundedPreceding, -1)
    scanned = materialize(df.withColumn("_local", F.coalesce(F.product(value).over(earlier), F.lit(1.0))))
    chunks = scanned.groupBy(*keys, CHUNK).agg(F.product(value).alias("_product"))
    prev = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*keys, CHUNK, F.coalesce(F.product("_product").over(prev), F.lit(1.0)).alias("_carry"))
    return scanned.join(carry, [*keys, CHUNK]).withColumn(out, F.col("_carry") * F.col("_local")).drop("_local", "_carry")
