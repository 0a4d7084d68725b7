"""Jobs producing per-bar signals on prepared vendor bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import signals as SG
from candlewick.plans.bars import prepared

KEYS = ("symbol", "interval")


def signals(spark: SparkSession, tables_dir: str, short: int = 5, long: int = 20, ahead: int = 0) -> DataFrame:
    return SG.signal_frame(prepared(spark, tables_dir), short, long, ahead=ahead)


def ma_regime(spark: SparkSession, tables_dir: str, short: int = 5, long: int = 20) -> DataFrame:
    """Which moving average leads on each prepared bar."""
    return signals(spark, tables_dir, short, long).select(
        *KEYS, "open_time", "close", "short_ma", "long_ma", F.col("regime").cast("int")
    )


def crossover_signals(spark: SparkSession, tables_dir: str, short: int = 5, long: int = 20) -> DataFrame:
    """Moving-average crossover signals on prepared bars, with the features."""
    return signals(spark, tables_dir, short, long).select(
        *KEYS, "open_time", "close", "returns", "rolling_mean", "rolling_std",
        "short_ma", "long_ma", "signal",
    )


def signal_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the bars where the 5-bar average crosses the 20-bar average."""
    return (
        signals(spark, tables_dir)
        .filter(F.col("signal").isin("buy", "sell"))
        .select(*KEYS, "open_time", "close", "signal")
    )


def momentum_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum call of each prepared bar from its own return and deviation."""
    p = prepared(spark, tables_dir)
    return p.select(
        *KEYS, "open_time", "returns", "rolling_std",
        SG.momentum_call(F.col("returns"), F.col("rolling_std")).alias("call"),
    )


def momentum_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the momentum rule says buy, sell or hold per series."""
    call = SG.momentum_call(F.col("returns"), F.col("rolling_std"))
    return prepared(spark, tables_dir).groupBy(*KEYS).agg(
        F.count_if(call == "buy").alias("n_buy"),
        F.count_if(call == "sell").alias("n_sell"),
        F.count_if(call == "hold").alias("n_hold"),
    )


def lagged_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous prepared bar's momentum call, usable without look-ahead."""
    return signals(spark, tables_dir).select(
        *KEYS, "open_time", "close", "returns", F.col("lagged_signal").alias("signal")
    )


def cyclic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeating five-step label schedule and its actions on prepared bars."""
    return signals(spark, tables_dir).select(*KEYS, "open_time", "step", "label", F.col("cycle_action").alias("action"))


def current_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: latest features, the momentum call now, and the latest crossover."""
    s = signals(spark, tables_dir)
    latest = F.max_by(
        F.struct(
            F.col("open_time").alias("as_of"),
            F.col("returns").alias("latest_return"),
            "rolling_mean",
            "rolling_std",
            F.col("call").alias("momentum_call"),
        ),
        F.col("step"),
    )
    cross = F.max_by(
        F.struct(F.col("signal").alias("last_cross_signal"), F.col("open_time").alias("last_cross_time")),
        F.when(F.col("signal").isNotNull(), F.col("step")),
    )
    return s.groupBy(*KEYS).agg(latest.alias("_l"), cross.alias("_c")).select(
        *KEYS, "_l.*", F.col("_c.last_cross_signal"), F.col("_c.last_cross_time")
    )
