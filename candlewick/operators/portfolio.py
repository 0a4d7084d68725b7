"""All-in / all-out accounts driven by any signal column, without a row loop.

Each order moves the whole account, so with a positive starting cash and
positive prices exactly one of cash and units is non-zero, and the state
after a bar depends only on the latest buy or sell:

    target[t]   = 1 for a buy, 0 for a sell, NULL otherwise
    position[t] = last non-NULL target up to t, or 0 (start flat)
    executed[t] = position[t] <> position[t-1]
    growth[t]   = close[t] / close[t-1] while long going into t, else 1
    value[t]    = initial * product(growth[0..t])

Fills are at the bar's close, units are fractional, and there are no fees
or shorting.  The scan runs per chunk of a series; each chunk computes its
values both for entering flat and for entering long, and a per-chunk summary
scanned per series picks the right one and the growth carried in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timefmt import ntz_micros
from candlewick.operators import series as S
from candlewick.session import materialize

ACCOUNT_COLUMNS = ("position", "executed", "units", "cash", "portfolio_value")


def _growth(prev_known: str, entering: int) -> Column:
    """Growth of the account over a bar, if its chunk is entered flat (0) or long (1)."""
    long_before = F.coalesce(F.col(prev_known), F.lit(entering)) == 1
    ratio = F.try_divide(F.col("close"), F.col("prev_close"))
    return F.when(F.col("prev_close").isNotNull() & long_before, ratio).otherwise(F.lit(1.0))


def _account_scan(df: DataFrame, keys: Sequence[str], order: str, target: Column):
    keys = list(keys)
    w = S.chunk_window(keys, order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_target", target)
    df = df.withColumn("_known", F.last("_target", ignorenulls=True).over(run))
    df = df.withColumn("_prev_known", F.lag("_known").over(w))

    df = df.withColumn("_r0", F.product(_growth("_prev_known", 0)).over(run)).withColumn(
        "_r1", F.product(_growth("_prev_known", 1)).over(run)
    )
    df = materialize(df)
    summ = df.groupBy(*keys, S.CHUNK).agg(
        F.max_by(F.col("_known"), F.col(order)).alias("_last_known"),
        F.max_by(F.col("_r0"), F.col(order)).alias("_p0"),
        F.max_by(F.col("_r1"), F.col(order)).alias("_p1"),
        F.min("close").alias("_min_close"),
    )
    prev = Window.partitionBy(*keys).orderBy(S.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summ = summ.withColumn(
        "_entering", F.coalesce(F.last("_last_known", ignorenulls=True).over(prev), F.lit(0))
    )
    summ = summ.withColumn("_factor", F.when(F.col("_entering") == 1, F.col("_p1")).otherwise(F.col("_p0")))
    summ = summ.withColumn("_carry", F.coalesce(F.product("_factor").over(prev), F.lit(1.0)))
    summ = summ.withColumn(
        "_series_ok", F.min("_min_close").over(Window.partitionBy(*keys)) > 0
    )
    return df, summ.select(*keys, S.CHUNK, "_entering", "_carry", "_series_ok")


def trade(
    df: DataFrame,
    target: Column,
    initial_cash: float | Column = 1000.0,
    keys: Sequence[str] = ("symbol", "interval"),
    order: str = "step",
) -> DataFrame:
    """Add ``position, executed, units, cash, portfolio_value`` for a target column.

    ``df`` holds chunked rows (``_chunk``, no neighbour copies) with ``close``
    and ``prev_close`` (previous row of the series, NULL on the first).
    ``target`` is 1 to be long, 0 to be flat, NULL to keep the position.
    Series with any close of 0 or below are dropped (see ``rejected_series``).
    """
    scanned, summ = _account_scan(df, keys, order, target)
    cash0 = initial_cash if isinstance(initial_cash, Column) else F.lit(float(initial_cash))
    entering = F.col("_entering")
    position = F.coalesce(F.col("_known"), entering).cast("int")
    prev_position = F.coalesce(F.col("_prev_known"), entering)
    # carry * r, then cash: while flat, r repeats exactly, so the value stays
    # bit-identical across chunk boundaries (the carry already holds the
    # previous chunk's product)
    value = cash0 * (F.col("_carry") * F.when(entering == 1, F.col("_r1")).otherwise(F.col("_r0")))
    return (
        scanned.join(summ, [*keys, S.CHUNK])
        .filter(F.col("_series_ok"))
        .withColumn("position", position)
        .withColumn("executed", position != prev_position)
        .withColumn("portfolio_value", value)
        .withColumn("units", F.when(F.col("position") == 1, F.col("portfolio_value") / F.col("close")).otherwise(F.lit(0.0)))
        .withColumn("cash", F.when(F.col("position") == 1, F.lit(0.0)).otherwise(F.col("portfolio_value")))
        .drop("_target", "_known", "_prev_known", "_r0", "_r1", "_entering", "_carry", "_series_ok")
    )


def account_ends(
    df: DataFrame,
    targets: Sequence[Column],
    keys: Sequence[str] = ("symbol", "interval"),
    order: str = "step",
    period: str | None = None,
) -> DataFrame:
    """Where the accounts of several strategies end, from one pass over the bars.

    ``df`` and each of ``targets`` are as for ``trade``, and so are the accounts.
    Bars are neither copied per strategy nor written: each chunk hands on a
    single row.  Returns ``keys``, ``account`` (position in ``targets``),
    ``growth`` (final value per unit of starting cash) and ``n_trades``.  With
    ``period``, a column that never falls along a series, there is a row for the
    end of each period too, counted from the start of the series.
    """
    keys, periods = list(keys), [period] if period else []
    w = S.chunk_window(keys, order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    each = range(len(targets))

    def trades(i: int, entering: int) -> Column:
        known, prev_known = (F.coalesce(F.col(f"{c}{i}"), F.lit(entering)) for c in ("_known", "_prev_known"))
        return F.count(F.when(known != prev_known, 1)).over(run)

    df = df.withColumns({f"_target{i}": t for i, t in enumerate(targets)})
    df = df.withColumns({f"_known{i}": F.last(f"_target{i}", ignorenulls=True).over(run) for i in each})
    df = df.withColumns({f"_prev_known{i}": F.lag(f"_known{i}").over(w) for i in each})
    scans = {"_min_close": F.min("close").over(run), "_next": F.lead(F.struct(order, *periods)).over(w)}
    for i in each:
        for e in (0, 1):
            scans |= {f"_r{e}_{i}": F.product(_growth(f"_prev_known{i}", e)).over(run), f"_n{e}_{i}": trades(i, e)}
    states = [
        F.struct(
            F.lit(i).alias("account"), F.col(f"_known{i}").alias("_known"),
            *(F.col(f"{c}_{i}").alias(c) for c in ("_r0", "_r1", "_n0", "_n1")),
        )
        for i in each
    ]
    closes = F.col("_next").isNull()
    changes = [~F.col(f"_next.{p}").eqNullSafe(F.col(p)) for p in periods]
    ends = df.withColumns(scans).filter(reduce(or_, changes, closes)).withColumn("_closes", closes)
    ends = ends.select(*keys, *periods, order, "_min_close", "_closes", F.explode(F.array(*states)).alias("_s")).select("*", "_s.*").drop("_s")

    # A few rows per account from here on.  Only those that close a chunk hand their state on.
    account = Window.partitionBy(*keys, "account")
    before = account.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_long", F.coalesce(F.last(F.when(F.col("_closes"), F.col("_known")), ignorenulls=True).over(before), F.lit(0)) == 1)
    for c in ("_r", "_n"):
        ends = ends.withColumn(c, F.when(F.col("_long"), F.col(f"{c}1")).otherwise(F.col(f"{c}0")))
    ends = ends.select(
        *keys, *periods, "account", order, (F.min("_min_close").over(account) > 0).alias("_series_ok"),
        (F.coalesce(F.product(F.when(F.col("_closes"), F.col("_r"))).over(before), F.lit(1.0)) * F.col("_r")).alias("growth"),
        (F.coalesce(F.sum(F.when(F.col("_closes"), F.col("_n"))).over(before), F.lit(0)) + F.col("_n")).alias("n_trades"),
    )
    last = F.max_by(F.struct("growth", "n_trades"), order).alias("_last")
    by = [*keys, *periods, "account"]
    return ends.filter("_series_ok").groupBy(*by).agg(last).select(*by, "_last.*")


def rejected_series(
    prepared: DataFrame, keys: Sequence[str] = ("symbol", "interval"), time_col: str = "open_time"
) -> DataFrame:
    """Series that cannot be traded: how many prepared closes are 0 or below, and the time of the first one."""
    bad = F.col("close") <= 0
    return (
        prepared.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(bad).alias("n_bad"),
            F.min(F.when(bad, F.col(time_col))).alias("first_bad_time"),
        )
        .filter("n_bad > 0")
    )


def final_value(order: str = "step") -> Column:
    """Aggregate: the portfolio value on the last row (an open position is valued, not sold)."""
    return F.max_by("portfolio_value", order).alias("final_value")


def _earliest_first(dd: Column, order: Column) -> Column:
    """Ordering key: deeper drawdown first, then the earlier row."""
    return F.struct(dd, -order)


def drawdowns(
    account: DataFrame,
    keys: Sequence[str] = ("symbol", "interval"),
    order: str = "step",
    time_col: str = "open_time",
) -> DataFrame:
    """Deepest fall of ``portfolio_value`` below its running peak, per series.

    The drawdown of a row is ``1 - value / peak`` with ``peak`` the highest
    value up to that row.  For positive values ``1 - v / max(P, p)`` equals
    ``max(1 - v / P, 1 - v / p)``, so given the peak ``P`` of all earlier
    chunks, a chunk's deepest drawdown is the larger of its own (against its
    own running peak) and ``1 - lowest / P``.  Each chunk is scanned once and
    only a per-chunk summary is windowed per series; rows are never joined
    back.  Ties go to the earliest trough; ``peak_time`` is the last bar at
    the peak before the trough.  Series that never fall below a peak get a
    drawdown of 0 and NULL peak and trough columns.

    ``account`` holds chunked account rows as returned by ``trade``.
    """
    keys = list(keys)
    run = S.chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    v, at, t = F.col("portfolio_value"), F.col(order), F.col(time_col)
    rows = (
        account.select(*keys, S.CHUNK, order, time_col, "portfolio_value")
        .withColumn("_peak", F.max(v).over(run))
        .withColumn("_peak_time", F.max_by(t, F.struct(v, at)).over(run))
        .withColumn("_dd", F.lit(1.0) - v / F.col("_peak"))
    )
    own = F.struct(
        F.col("_dd").alias("dd"), at.alias("at"), t.alias("trough_time"), v.alias("trough_value"),
        F.col("_peak").alias("peak_value"), F.col("_peak_time").alias("peak_time"),
    )
    summ = rows.groupBy(*keys, S.CHUNK).agg(
        F.max_by(own, _earliest_first(F.col("_dd"), at)).alias("_own"),
        F.min_by(F.struct(at.alias("at"), t.alias("time"), v.alias("value")), F.struct(v, at)).alias("_low"),
        F.max(v).alias("_chunk_peak"),
        F.max_by(t, F.struct(v, at)).alias("_chunk_peak_time"),
        F.max_by(v, at).alias("_last_value"),
    )
    prev = Window.partitionBy(*keys).orderBy(S.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summ = summ.withColumn("_carried_peak", F.max("_chunk_peak").over(prev)).withColumn(
        "_carried_peak_time", F.max_by("_chunk_peak_time", F.struct("_chunk_peak", S.CHUNK)).over(prev)
    )
    low, own_c, peak = F.col("_low"), F.col("_own"), F.col("_carried_peak")
    carried = F.struct(
        (F.lit(1.0) - low["value"] / peak).alias("dd"), low["at"].alias("at"),
        low["time"].alias("trough_time"), low["value"].alias("trough_value"),
        peak.alias("peak_value"), F.col("_carried_peak_time").alias("peak_time"),
    )
    carried_wins = peak.isNotNull() & (
        (carried["dd"] > own_c["dd"]) | ((carried["dd"] == own_c["dd"]) & (carried["at"] < own_c["at"]))
    )
    best = F.when(carried_wins, carried).otherwise(own_c)
    summ = summ.withColumn("_best", best)
    out = summ.groupBy(*keys).agg(
        F.max_by("_best", _earliest_first(F.col("_best.dd"), F.col("_best.at"))).alias("_b"),
        F.max_by("_last_value", S.CHUNK).alias("final_value"),
    )
    fell = F.col("_b.dd") > 0
    return out.select(
        *keys,
        F.col("_b.dd").alias("max_drawdown"),
        *[F.when(fell, F.col(f"_b.{c}")).alias(c) for c in ("peak_value", "peak_time", "trough_value", "trough_time")],
        "final_value",
    )


def turnover(
    account: DataFrame,
    keys: Sequence[str] = ("symbol", "interval"),
    order: str = "step",
    time_col: str = "open_time",
) -> DataFrame:
    """Executed orders and holding time per series, in one aggregate.

    Orders alternate buy, sell, buy, ... from a flat start, so the total time
    held is the sum of sell times minus the sum of buy times, plus the last
    bar's time if a position is still open.  Holding is counted from the buy
    bar to the sell bar (or to the last bar), in bars and in hours.
    """
    keys = list(keys)
    executed, pos = F.col("executed"), F.col("position")
    buy, sell = executed & (pos == 1), executed & (pos == 0)
    micros = ntz_micros(F.col(time_col)).cast("decimal(38,0)")
    at = F.col(order).cast("decimal(38,0)")

    def held(x: Column) -> Column:
        return F.sum(F.when(sell, x).when(buy, -x).otherwise(F.lit(0).cast("decimal(38,0)")))

    agg = account.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(executed).alias("n_orders"),
        F.count_if(buy).alias("n_buys"),
        F.count_if(sell).alias("n_sells"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.max_by(pos, F.col(order)).alias("_open"),
        held(micros).alias("_held_micros"),
        held(at).alias("_held_bars"),
        F.max(micros).alias("_last_micros"),
        F.max(at).alias("_last_at"),
    )
    is_open = F.col("_open") == 1
    held_micros = F.col("_held_micros") + F.when(is_open, F.col("_last_micros")).otherwise(F.lit(0))
    held_bars = F.col("_held_bars") + F.when(is_open, F.col("_last_at")).otherwise(F.lit(0))
    span_days = F.timestamp_diff("MICROSECOND", F.col("first_time"), F.col("last_time")) / F.lit(86_400e6)
    n_buys = F.col("n_buys")
    return agg.select(
        *keys, "n_bars", "n_orders", "n_buys", "n_sells", "first_time", "last_time",
        span_days.alias("span_days"),
        F.when(span_days > 0, F.col("n_orders") / span_days).alias("orders_per_day"),
        F.when(n_buys > 0, held_bars.cast("double") / n_buys).alias("avg_hold_bars"),
        F.when(n_buys > 0, held_micros.cast("double") / F.lit(3_600e6) / n_buys).alias("avg_hold_hours"),
    )
