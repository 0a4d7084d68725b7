"""How much a result is worth: correlation between markets, and a strategy against luck."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timefmt import ntz_micros
from candlewick.operators.series import time_bucket

# One task sees the returns of up to twice so many symbols in so many hours.
SYMBOLS_PER_BLOCK = 256
HOURS_PER_BLOCK = 4096

# Results closer together than this, relatively, count as equal.
EQUAL = 1e-9

PAIR = ("symbol_a", "symbol_b")
SUMS = ("n_hours", "a", "b", "aa", "bb", "ab")


def hourly_returns(bars: DataFrame) -> DataFrame:
    """symbol, open_time and returns of hourly bars: close over the close exactly one hour earlier, minus one.

    Hours without a bar or close, and the hours after them, have no return.
    """
    known = bars.filter("close is not null").select("symbol", "open_time", "close")
    next_hour = F.timestamp_add("HOUR", F.lit(1), "open_time").alias("open_time")
    earlier = known.select("symbol", next_hour, F.col("close").alias("_earlier"))
    moved = known.join(earlier, ["symbol", "open_time"])
    return moved.select("symbol", "open_time", (F.col("close") / F.col("_earlier") - 1).alias("returns"))


def _block_sums(table: pa.Table) -> pa.Table:
    """Sums over common hours for the pairs of symbols that belong to one pair of blocks."""
    names, symbol = np.unique(table["symbol"].to_numpy(), return_inverse=True)
    times, time = np.unique(table["at"].to_numpy(), return_inverse=True)
    block = np.zeros(len(names), np.int64)
    block[symbol] = table["block"].to_numpy()
    x, known = np.zeros((2, len(names), len(times)))
    x[symbol, time] = table["returns"].to_numpy()
    known[symbol, time] = 1
    n, own, squares = known @ known.T, x @ known.T, (x * x) @ known.T
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    wanted = (np.minimum.outer(block, block) == low) & (np.maximum.outer(block, block) == high) & (n > 0)
    a, b = np.nonzero(np.triu(wanted, 1))
    sums = (n[a, b].astype(np.int64), own[a, b], own[b, a], squares[a, b], squares[b, a], (x @ x.T)[a, b])
    return pa.table([pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), *map(pa.array, sums)], [*PAIR, *SUMS])


def pair_sums(returns: DataFrame) -> DataFrame:
    """For each pair of symbols with a common hour: hours, sums, sums of squares and of products over those hours.

    Symbols are dealt out to blocks, and each pair of blocks meets once per span of
    hours, so no task sees all symbols or the whole time.
    """
    blocks = -(-returns.select("symbol").distinct().count() // SYMBOLS_PER_BLOCK)
    if not blocks:
        return returns.sparkSession.createDataFrame([], _sums_schema())
    own, other = F.col("block"), F.col("other")
    cells = (
        returns.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        .select(
            "symbol", "returns", "block", ntz_micros(F.col("open_time")).alias("at"),
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
            time_bucket(F.col("open_time"), 3600, HOURS_PER_BLOCK).alias("span"),
        )
    )
    parts = cells.groupBy("low", "high", "span").applyInArrow(_block_sums, _sums_schema())
    return parts.groupBy(*PAIR).agg(*(F.sum(c).alias(c) for c in SUMS))


def _sums_schema() -> str:
    return "symbol_a string, symbol_b string, n_hours long, " + ", ".join(f"{c} double" for c in SUMS[1:])


def correlations(returns: DataFrame, sums: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of ``pair_sums`` with at least two common hours.

    NULL if either symbol's returns are all equal in those hours.  Sums can't tell
    nearly equal returns from equal ones, so such pairs are worked out from their rows.
    """
    def spread(total: str, squares: str) -> Column:
        return F.col("n_hours") * F.col(squares) - F.col(total) ** 2

    def vague(total: str, squares: str) -> Column:
        return (F.col(squares) > 0) & (spread(total, squares) < 1e-6 * F.col("n_hours") * F.col(squares))

    both = F.col("n_hours") * F.col("ab") - F.col("a") * F.col("b")
    moving = (F.col("aa") > 0) & (F.col("bb") > 0)
    ratio = F.try_divide(both, F.sqrt(F.abs(spread("a", "aa"))) * F.sqrt(F.abs(spread("b", "bb"))))
    pairs = sums.filter("n_hours >= 2").withColumn("_vague", moving & (vague("a", "aa") | vague("b", "bb")))

    a, b = (returns.select(F.col("symbol").alias(s), "open_time", F.col("returns").alias(f"_{s}")) for s in PAIR)
    rows = pairs.filter("_vague").select(*PAIR).join(a, "symbol_a").join(b, ["symbol_b", "open_time"])
    varied = (F.min("_symbol_a") < F.max("_symbol_a")) & (F.min("_symbol_b") < F.max("_symbol_b"))
    spreads = F.stddev_pop("_symbol_a") * F.stddev_pop("_symbol_b")
    exact = rows.groupBy(*PAIR).agg(F.when(varied, F.try_divide(F.covar_pop(*(f"_{s}" for s in PAIR)), spreads)).alias("_exact"))
    found = F.when(F.col("_vague"), F.col("_exact")).when(moving, ratio)
    bounded = F.when(found.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
    return pairs.join(exact, list(PAIR), "left").select(*PAIR, "n_hours", bounded.alias("correlation"))


_LUCK = pa.schema({"symbol": pa.string(), "n_shifts": pa.int64(), "final_value": pa.float64(), "luck_share": pa.float64()})


def _luck(table: pa.Table) -> pa.Table:
    order = np.argsort(table["step"].to_numpy())
    moves = np.diff(np.log(table["close"].to_numpy()[order]))
    if not len(moves):
        return _LUCK.empty_table()
    held = table["position"].to_numpy()[order][:-1].astype(float)
    # One circular correlation gives the result of every shift.
    shifted = np.fft.irfft(np.fft.rfft(held) * np.conj(np.fft.rfft(moves)), len(moves))
    own = float(moves @ held)
    row = (table["symbol"][0].as_py(), len(moves), 1000 * float(np.exp(own)), float(np.mean(shifted >= own - EQUAL)))
    return pa.Table.from_pylist([dict(zip(_LUCK.names, row, strict=True))], _LUCK)


def luck_shares(account: DataFrame) -> DataFrame:
    """The share of all shifts in time of a holding pattern that earn at least as much as the pattern itself.

    ``account`` holds symbol, step, close and position of hourly bars.  Each symbol is
    one group: a year has 8,760 hours, so a group stays small whatever the number of
    symbols.  Symbols with a single row have no move and are left out.
    """
    schema = "symbol string, n_shifts long, final_value double, luck_share double"
    return account.select("symbol", "step", "close", "position").groupBy("symbol").applyInArrow(_luck, schema)
