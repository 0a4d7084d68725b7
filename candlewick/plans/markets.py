"""Jobs that look at all markets together: repaired bars, dollar prices and a portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import finite_or_null
from candlewick.functions.text import action_target
from candlewick.operators import bars as B
from candlewick.operators import evaluation as E
from candlewick.operators import grid as G
from candlewick.operators import portfolio as PF
from candlewick.operators import rates as R
from candlewick.operators import signals as SG
from candlewick.operators.series import CHUNK
from candlewick.plans.bars import current_bars
from candlewick.plans.jobs import prepared_hourly
from candlewick.session import new_work_dir
from candlewick.sources import candles
from candlewick.sources.tables import read_table, write_table


def run_bar_repair(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the repaired hourly bars to ``out_dir/repaired_bars``."""
    bars, responses = (
        read_table(spark, tables_dir, name).filter(F.col("interval") == "1h") for name in ("bars", "candle_responses")
    )
    vendor = B.clean_bars(bars, (*B.BAR_ID, "open", "high", "low", "close", "volume", "num_trades"))
    return write_table(B.repair(vendor, candles.ingest_candles(responses)), f"{out_dir}/repaired_bars")


def repair_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly bar table: the vendor's bars, with gaps and unusable closes filled by the candle service."""
    return run_bar_repair(spark, tables_dir, new_work_dir(spark, "bar-repair"))


def repaired_prepared(repaired: DataFrame) -> DataFrame:
    """Prepared rows of repaired hourly bars."""
    return prepared_hourly(repaired.select("symbol", F.col("open_time").alias("date"), "close"))


def usd_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close and traded value of each current bar in US dollars, at the rate that held when the bar closed."""
    bars = current_bars(spark, tables_dir, (*B.BAR_ID, "close", "close_time", "quote_volume"))
    listed = bars.join(R.quote_assets(read_table(spark, tables_dir, "markets")), "symbol")
    rated = R.with_usd_rate(listed, "close_time", read_table(spark, tables_dir, "quote_rates"))
    in_usd = (
        (finite_or_null(F.col(c)) * F.col("usd_rate")).alias(f"{c}_usd") for c in ("close", "quote_volume")
    )
    return rated.select(*B.BAR_ID, "quote_asset", "usd_rate", *in_usd)


def portfolio_days(rows: DataFrame, cash: float = 1000.0) -> DataFrame:
    """Daily worth in dollars of equal parts of ``cash`` put into each series.

    ``rows`` holds each series' traded bars: symbol, open_time, close, position,
    growth (of the account since its start) and usd_rate.  A part stays in dollars
    until the series' first bar.  The total of a day is the starting cash plus all
    changes so far, so series without a bar on some day need no filled-in rows.
    """
    day = F.to_date("open_time").alias("day")
    last = F.max_by(F.struct("close", "growth", "position", "usd_rate"), "open_time").alias("last")
    first = F.min_by(F.struct("close", "usd_rate"), "open_time").alias("first")
    daily = rows.groupBy("symbol", day).agg(last, first)
    so_far = Window.partitionBy("symbol").orderBy("day")
    start = F.first("first").over(so_far)
    daily = daily.withColumn("start", start).select(
        "symbol", "day", F.col("last.position").alias("n_long"),
        (F.col("last.growth") * F.col("last.usd_rate") / F.col("start.usd_rate")).alias("portfolio"),
        (F.col("last.close") / F.col("start.close") * F.col("last.usd_rate") / F.col("start.usd_rate")).alias("hold"),
    )
    opening = {"portfolio": 1.0, "hold": 1.0, "n_long": 0}
    changes = daily.select("symbol", "day", *((F.col(c) - F.lag(c, 1, v).over(so_far)).alias(c) for c, v in opening.items()))
    days = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in opening))
    # One row per day from here on.
    until = Window.orderBy("day")
    n = F.lit(rows.select("symbol").distinct().count())
    worth = (
        (F.lit(cash) * (1 + F.sum(c).over(until) / n)).alias(f"{c}_value") for c in ("portfolio", "hold")
    )
    return days.select("day", *worth, F.sum("n_long").over(until).alias("n_long"))


def run_portfolio(spark: SparkSession, tables_dir: str, out_dir: str, cash: float = 1000.0) -> DataFrame:
    """Trade all repaired series on their crossovers and value the whole in dollars per day.

    Writes ``repaired_bars``, ``left_out`` (series that take no part, with the
    reason) and ``portfolio``, all under ``out_dir``.
    """
    repaired = run_bar_repair(spark, tables_dir, out_dir)
    signals = SG.signal_frame(repaired_prepared(repaired), keys=("symbol",))
    rows = signals.select("symbol", "open_time", CHUNK, "step", "close", "prev_close", "signal")
    traded = PF.trade(rows, action_target(F.col("signal")), 1.0, keys=("symbol",)).select(
        "symbol", "open_time", "step", "close", "position", F.col("portfolio_value").alias("growth"),
        F.timestamp_add("HOUR", F.lit(1), "open_time").alias("closed_at"),
    )
    assets = R.quote_assets(read_table(spark, tables_dir, "markets"))
    rated = R.with_usd_rate(traded.join(assets, "symbol", "left"), "closed_at", read_table(spark, tables_dir, "quote_rates"))
    rated = write_table(rated, f"{out_dir}/accounts")
    firsts = rated.filter("step = 0").select("symbol", "quote_asset", "usd_rate")
    reason = (
        F.when(F.col("_traded").isNull(), "no traded rows")
        .when(F.col("quote_asset").isNull(), "no market")
        .when(F.col("usd_rate").isNull(), "no rate at the first traded row")
    )
    symbols = repaired.select("symbol").distinct().join(firsts.withColumn("_traded", F.lit(True)), "symbol", "left")
    left_out = symbols.select("symbol", reason.alias("reason")).filter("reason is not null")
    left_out = write_table(left_out, f"{out_dir}/left_out")
    return write_table(portfolio_days(rated.join(left_out, "symbol", "left_anti"), cash), f"{out_dir}/portfolio")


def portfolio_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1000 US dollars split over all markets and traded on crossovers, against buy and hold, per day."""
    return run_portfolio(spark, tables_dir, new_work_dir(spark, "portfolio"))


def run_walk_forward(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Choose each market's crossover parameters month by month from past results; write ``choices`` under ``out_dir``."""
    repaired = run_bar_repair(spark, tables_dir, out_dir)
    series = repaired.select("symbol", F.lit("1h").alias("interval"), "open_time", "close")
    rows = G.valid_rows(read_table(spark, tables_dir, "strategy_grid"), "crossover")
    return write_table(G.walk_forward(series, rows).drop("interval"), f"{out_dir}/choices")


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What tuning is worth: each month, trade the parameters that did best until then."""
    return run_walk_forward(spark, tables_dir, new_work_dir(spark, "walk-forward"))


def crossover_luck_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's crossover result, and the share of shifted holding patterns that earn as much."""
    repaired = run_bar_repair(spark, tables_dir, new_work_dir(spark, "luck-test"))
    signals = SG.signal_frame(repaired_prepared(repaired), keys=("symbol",))
    rows = signals.select("symbol", CHUNK, "step", "close", "prev_close", "signal")
    return E.luck_shares(PF.trade(rows, action_target(F.col("signal")), keys=("symbol",)))


def run_return_correlations(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``returns`` and ``pair_sums`` of all markets under ``out_dir``, and return their correlations."""
    repaired = run_bar_repair(spark, tables_dir, out_dir)
    returns = write_table(E.hourly_returns(repaired), f"{out_dir}/returns")
    return E.correlations(returns, write_table(E.pair_sums(returns), f"{out_dir}/pair_sums"))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly returns for every pair of markets, to spread money over unlike ones."""
    return run_return_correlations(spark, tables_dir, new_work_dir(spark, "correlations"))
