"""Jobs on how far results can be trusted and what may be lost: honest backtests, sizing and loss limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.numeric import is_finite
from candlewick.functions.text import action_target
from candlewick.operators import bars as B
from candlewick.operators import deliveries as D
from candlewick.operators import evaluation as E
from candlewick.operators import exponential as X
from candlewick.operators import limits as L
from candlewick.operators import portfolio as PF
from candlewick.operators import signals as SG
from candlewick.operators.series import CHUNK
from candlewick.plans.bars import prepared, series
from candlewick.plans.markets import run_bar_repair
from candlewick.plans.strategies import ACCOUNT, KEYS, crossover_account
from candlewick.session import new_work_dir
from candlewick.sources.tables import read_table, write_table


def point_in_time_backtest(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Trade each hourly market on only the bars delivered by each bar's close, and show what hindsight adds.

    ``hindsight_value`` is the account of the crossover strategy on today's bars.
    """
    hindsight = crossover_account(SG.signal_frame(prepared(spark, tables_dir, interval="1h")), cash).select(
        *KEYS, CHUNK, "step", "open_time", "close", "prev_close", F.col("portfolio_value").alias("hindsight_value"),
        F.timestamp_add("HOUR", F.lit(1), "open_time").alias("decided_at"),
    )
    known = D.known_averages(hindsight, D.hourly_deliveries(read_table(spark, tables_dir, "bars")))
    leads = SG.regime(F.col("short_ma"), F.col("long_ma"))
    action = F.when(leads == 1, "BUY").when(leads == -1, "SELL").otherwise("HOLD")
    traded = PF.trade(known.withColumn("action", action), action_target(F.col("action")), cash)
    return traded.select("symbol", "open_time", "close", "action", *ACCOUNT, "hindsight_value")


def risk_sized_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold each series while its fast average leads, with less money the more its price swings."""
    usable = series(spark, tables_dir).filter(is_finite(F.col("close")) & (F.col("close") > 0))
    return X.swing_sized_accounts(usable)


def run_loss_limits(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``limits`` and each symbol's share of broken ones, ``broken_shares``, under ``out_dir``."""
    returns = E.hourly_returns(run_bar_repair(spark, tables_dir, out_dir))
    limits = write_table(L.loss_limits(returns), f"{out_dir}/limits")
    share = F.avg(F.col("broken").cast("double")).alias("broken_share")
    write_table(limits.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_limits"), share), f"{out_dir}/broken_shares")
    return limits


def loss_limit_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's hourly loss limit from its past 30 days, and whether the next return broke it."""
    return run_loss_limits(spark, tables_dir, new_work_dir(spark, "loss-limits"))


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest candle requests that would fetch every hour still missing from each market's history."""
    repaired = run_bar_repair(spark, tables_dir, new_work_dir(spark, "backfill"))
    full_hour = F.date_trunc("HOUR", "open_time").cast("timestamp_ntz") == F.col("open_time")
    closes = repaired.filter(F.col("close").isNotNull() & full_hour)
    return L.fewest_requests(B.bar_gaps(closes.withColumn("interval", F.lit("1h"))))
