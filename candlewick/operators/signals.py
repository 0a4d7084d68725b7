"""Signals on prepared rows: moving-average regime and crossovers, momentum calls,
the price-blind five-step schedule, and the neighbour values scoring needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import sign_direction
from candlewick.functions.text import cycle_label, label_action
from candlewick.operators import series as S
from candlewick.operators.bars import BAR_KEYS
from candlewick.session import chunk_rows

# Relative tolerance under which two moving averages count as level.
TIE_TOLERANCE = 1e-12


def regime(short_ma: Column, long_ma: Column) -> Column:
    """1 if the short average leads, -1 if it trails, 0 when level or either is missing."""
    level = F.abs(short_ma - long_ma) <= F.lit(TIE_TOLERANCE) * F.abs(long_ma)
    return (
        F.when(short_ma.isNull() | long_ma.isNull() | level, F.lit(0))
        .when(short_ma > long_ma, F.lit(1))
        .otherwise(F.lit(-1))
    )


def crossover(reg: Column, prev_reg: Column) -> Column:
    """'buy' on entering regime 1, 'sell' on entering -1 (leaving 0 counts), else NULL."""
    prev = F.coalesce(prev_reg, F.lit(0))
    return F.when((reg == 1) & (prev != 1), "buy").when((reg == -1) & (prev != -1), "sell")


def momentum_call(r: Column, s: Column) -> Column:
    """'buy' if r > 0 and r > s; 'sell' if r < 0 and |r| > s; else 'hold' (strict comparisons)."""
    return (
        F.when((r > 0) & (r > s), "buy")
        .when((r < 0) & (F.abs(r) > s), "sell")
        .otherwise("hold")
    )


def signal_frame(
    prepared: DataFrame,
    short: int = 5,
    long: int = 20,
    keys: Sequence[str] = BAR_KEYS,
    ahead: int = 0,
) -> DataFrame:
    """Prepared rows with every per-bar signal column.

    Adds ``short_ma``, ``long_ma`` (trailing means over prepared rows, NULL
    until a full frame), ``regime``, crossover ``signal``, the momentum
    ``call``, the look-ahead-free ``lagged_signal`` (previous row's call, ''
    on the first row), cyclic ``label`` / ``cycle_action``, ``prev_close``,
    ``prev_signal``, ``prev_cycle_action`` and, when ``ahead`` is 1,
    ``next_returns`` and ``next_time``.  Columns a caller does not select are pruned by the
    optimiser.  The result keeps ``_chunk`` for the account scan that follows.
    """
    if short < 1 or long < 1:
        raise ValueError("moving-average windows must be at least 1")
    spark = prepared.sparkSession
    behind = max(short, long) + 1
    df = S.with_neighbours(prepared, "step", chunk_rows(spark), behind=behind, ahead=ahead)
    w = S.chunk_window(keys, "step")
    close = F.col("close")
    df = (
        df.withColumn("short_ma", S.full_frame(F.avg, close, w, short))
        .withColumn("long_ma", S.full_frame(F.avg, close, w, long))
        .withColumn("regime", regime(F.col("short_ma"), F.col("long_ma")))
        .withColumn("signal", crossover(F.col("regime"), F.lag("regime").over(w)))
        .withColumn("prev_signal", F.lag("signal").over(w))
        .withColumn("call", momentum_call(F.col("returns"), F.col("rolling_std")))
        .withColumn("lagged_signal", F.coalesce(F.lag("call").over(w), F.lit("")))
        .withColumn("prev_close", F.lag("close").over(w))
        .withColumn("label", cycle_label(F.col("step")))
        .withColumn("cycle_action", label_action(F.col("label")))
        .withColumn(
            "prev_cycle_action",
            F.when(F.col("step") > 0, label_action(cycle_label(F.col("step") - 1))),
        )
        .withColumn("actual", sign_direction(F.col("returns")))
    )
    if ahead:
        df = df.withColumn("next_returns", F.lead("returns").over(w)).withColumn("next_time", F.lead("open_time").over(w))
    return S.own_rows(df)


def directional_scores(df: DataFrame, keys: Sequence[str], call: Column, move: Column, *also: Column) -> DataFrame:
    """Per series: calls that were 'buy'/'sell' (any case), how many matched the move.

    ``correct`` counts a buy followed by a rise or a sell followed by a fall;
    a flat or unknown move makes a call wrong.  ``accuracy`` is 0 with no calls.
    Further aggregates in ``also`` come before these columns.
    """
    c = F.lower(call)
    scored = c.isin("buy", "sell")
    right = ((c == "buy") & (move > 0)) | ((c == "sell") & (move < 0))
    return (
        df.groupBy(*keys)
        .agg(
            *also,
            F.count_if(scored & right).alias("correct"),
            F.count_if(scored).alias("total"),
        )
        .withColumn(
            "accuracy",
            F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("correct") / F.col("total")),
        )
    )
