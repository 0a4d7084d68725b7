"""Backtests of the cyclic, crossover and momentum strategies on vendor bars, and their scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.text import action_target, upper_action
from candlewick.operators import portfolio as PF
from candlewick.operators import signals as SG
from candlewick.operators.series import CHUNK
from candlewick.plans.bars import prepared
from candlewick.plans.signals import signals
from candlewick.session import new_work_dir
from candlewick.sources.tables import read_table, write_table

KEYS = ("symbol", "interval")
STRATEGIES = ("cyclic", "crossover", "momentum")
STRATEGY_KEYS = ("strategy", *KEYS)
ACCOUNT = ("position", "executed", "units", "cash", "portfolio_value")


def _rows(sig: DataFrame, *columns) -> DataFrame:
    """What trading needs of the signal rows, and the given columns: the account scan stores its input."""
    return sig.select(*KEYS, CHUNK, "step", "open_time", "close", "prev_close", *columns)


def cyclic_account(sig: DataFrame, cash: float = 1000.0, shown: Sequence[str] = ()) -> DataFrame:
    """Trade the five-step schedule's action column, keeping the columns ``shown``."""
    rows = _rows(sig, F.col("cycle_action").alias("action"), *shown)
    return PF.trade(rows, action_target(F.col("action")), cash)


def crossover_account(sig: DataFrame, cash: float = 1000.0) -> DataFrame:
    """Trade the crossover signal."""
    rows = _rows(sig, upper_action(F.col("signal")).alias("action"))
    return PF.trade(rows, action_target(F.col("action")), cash)


def momentum_account(sig: DataFrame, cash: float = 1000.0, shown: Sequence[str] = ()) -> DataFrame:
    """Trade the lagged momentum signal, keeping the columns ``shown``."""
    rows = _rows(sig, "lagged_signal", upper_action(F.col("lagged_signal")).alias("action"), *shown)
    return PF.trade(rows, action_target(F.col("lagged_signal")), cash)


def all_accounts(sig: DataFrame, cash: float = 1000.0) -> DataFrame:
    """The accounts of all three strategies, told apart by ``strategy``, from one pass over the signals."""
    signal = {"cyclic": "cycle_action", "crossover": "signal", "momentum": "lagged_signal"}
    targets = [F.struct(F.lit(s).alias("strategy"), action_target(F.col(c)).alias("target")) for s, c in signal.items()]
    return PF.trade(_rows(sig, F.inline(F.array(*targets))), F.col("target"), cash, keys=STRATEGY_KEYS)


def run_cyclic_backtest(spark: SparkSession, tables_dir: str, out_dir: str, cash: float = 1000.0) -> DataFrame:
    """Trade the repeating schedule; write the account per bar to ``out_dir/accounts``.

    Series left out for a prepared close of 0 or below are listed in ``out_dir/rejected_series``.
    Both come from the prepared rows, which are kept in ``out_dir/prepared``.
    """
    rows = write_table(prepared(spark, tables_dir), f"{out_dir}/prepared")
    write_table(PF.rejected_series(rows), f"{out_dir}/rejected_series")
    account = cyclic_account(SG.signal_frame(rows), cash, ("short_ma", "long_ma", "signal", "label")).select(
        *KEYS, "open_time", "close", "short_ma", "long_ma", "signal", "label", "action", *ACCOUNT
    )
    return write_table(account, f"{out_dir}/accounts")


def cyclic_backtest(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Trade the repeating schedule on every prepared series, showing crossover columns."""
    return run_cyclic_backtest(spark, tables_dir, new_work_dir(spark, "cyclic-backtest"), cash)


def crossover_backtest(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Trade the crossover signals of every series."""
    return crossover_account(signals(spark, tables_dir), cash).select(
        *KEYS, "open_time", "close", "action", *ACCOUNT
    )


def momentum_backtest(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Trade the lagged momentum signal, showing each bar's signal and actual move."""
    return momentum_account(signals(spark, tables_dir), cash, ("actual",)).select(
        *KEYS, "open_time", "close", F.col("lagged_signal").alias("signal"), "actual", "action", *ACCOUNT
    )


def momentum_scores(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Final account value and directional accuracy of the lagged momentum strategy."""
    account = momentum_account(signals(spark, tables_dir), cash, ("returns",))
    return SG.directional_scores(account, KEYS, F.col("lagged_signal"), F.col("returns"), PF.final_value())


def crossover_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Did a crossover buy precede a rising bar and a sell a falling one?"""
    s = signals(spark, tables_dir)
    return SG.directional_scores(s, KEYS, F.col("prev_signal"), F.col("returns"))


def cyclic_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directional accuracy of the price-blind schedule."""
    s = signals(spark, tables_dir)
    return SG.directional_scores(s, KEYS, F.col("prev_cycle_action"), F.col("returns"))


def strategy_final_values(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Final value per series of the cyclic, crossover and momentum strategies."""
    accounts = all_accounts(signals(spark, tables_dir), cash)
    own = (F.when(F.col("strategy") == s, F.col("step")) for s in STRATEGIES)
    values = (F.max_by("portfolio_value", at).alias(f"{s}_value") for s, at in zip(STRATEGIES, own, strict=True))
    return accounts.groupBy(*KEYS).agg(*values)


def rejected_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that no strategy trades because of a prepared close of 0 or below, and where those begin."""
    return PF.rejected_series(prepared(spark, tables_dir))


def buy_and_hold_value(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Buy on the first prepared bar and hold to the last."""
    p = prepared(spark, tables_dir)
    return (
        p.groupBy(*KEYS)
        .agg(
            F.min_by("close", "step").alias("first_close"),
            F.max_by("close", "step").alias("last_close"),
            F.min("close").alias("_min"),
        )
        .filter(F.col("_min") > 0)
        .select(
            *KEYS, "first_close", "last_close",
            (F.lit(cash) * F.col("last_close") / F.col("first_close")).alias("final_value"),
        )
    )


def trade_log(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Every executed order of the three strategies with price, units and account after it."""
    return all_accounts(signals(spark, tables_dir), cash).filter("executed").select(
        *STRATEGY_KEYS, "open_time",
        F.when(F.col("position") == 1, "BUY").otherwise("SELL").alias("side"),
        F.col("close").alias("price"),
        (F.col("portfolio_value") / F.col("close")).alias("units"),
        F.col("cash").alias("cash_after"),
        F.col("portfolio_value").alias("value_after"),
    )


def strategy_leaderboard(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` series by momentum final value, with accuracy."""
    order = [F.col("final_value").desc(), F.col("symbol").asc(), F.col("interval").asc()]
    best = momentum_scores(spark, tables_dir).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *KEYS, "final_value", "accuracy",
    )


def venue_accuracy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum calls and results pooled per trading venue."""
    scores = momentum_scores(spark, tables_dir)
    venues = read_table(spark, tables_dir, "markets").select("symbol", "venue")
    return (
        scores.join(venues, "symbol")
        .groupBy("venue")
        .agg(
            F.count(F.lit(1)).alias("n_series"),
            F.sum("correct").cast("bigint").alias("correct"),
            F.sum("total").cast("bigint").alias("total"),
            F.avg("final_value").alias("mean_final_value"),
        )
        .withColumn(
            "accuracy",
            F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("correct") / F.col("total")),
        )
        .select("venue", "n_series", "correct", "total", "accuracy", "mean_final_value")
    )


def max_drawdown(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Deepest fall of each strategy's account below its running peak, per series.

    Ranks the cyclic, crossover and momentum strategies by risk as well as by
    final value: ``max_drawdown`` is the largest ``1 - value / peak`` along
    the series, with the peak and trough it was measured between.
    """
    return PF.drawdowns(all_accounts(signals(spark, tables_dir), cash), STRATEGY_KEYS)


def strategy_turnover(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Executed orders per day and average holding time per series and strategy.

    A strategy that trades many times a day and holds for a bar or two is
    mostly trading on noise; this shows which series and strategies do.
    """
    return PF.turnover(all_accounts(signals(spark, tables_dir), cash), STRATEGY_KEYS)


def strategy_risk_report(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Per series, the three strategies side by side: value, deepest fall and trading rate.

    For choosing a strategy per market: ``value_rank`` orders the strategies
    of a series by final value (1 = best), and ``return_over_drawdown`` is
    the total return divided by the maximum drawdown (NULL when the account
    never fell).  Each account is computed once and feeds both measures.
    """
    accounts = all_accounts(signals(spark, tables_dir), cash)
    falls = PF.drawdowns(accounts, STRATEGY_KEYS).select(*STRATEGY_KEYS, "final_value", "max_drawdown")
    orders = PF.turnover(accounts, STRATEGY_KEYS).select(*STRATEGY_KEYS, "n_orders", "orders_per_day", "avg_hold_hours")
    out = falls.join(orders, list(STRATEGY_KEYS))
    per_series = Window.partitionBy(*KEYS).orderBy(F.col("final_value").desc(), F.col("strategy"))
    ratio = F.when(
        F.col("max_drawdown") > 0, (F.col("final_value") / F.lit(cash) - F.lit(1.0)) / F.col("max_drawdown")
    )
    return out.select(
        *KEYS, "strategy", "final_value", "max_drawdown", ratio.alias("return_over_drawdown"),
        "n_orders", "orders_per_day", "avg_hold_hours",
        F.row_number().over(per_series).cast("int").alias("value_rank"),
    )
