"""Jobs over the vendor bar file: current table, quality views and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.numeric import is_finite
from candlewick.operators import bars as B
from candlewick.operators import features as FE
from candlewick.session import new_work_dir
from candlewick.sources.tables import read_table, write_table


def current_bars(spark: SparkSession, tables_dir: str, columns=B.BAR_COLUMNS) -> DataFrame:
    return B.clean_bars(read_table(spark, tables_dir, "bars"), columns)


def bar_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of all current bars; which delivery is current doesn't matter for them."""
    return read_table(spark, tables_dir, "bars").select(*B.BAR_ID).distinct()


def series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.current_closes(read_table(spark, tables_dir, "bars"))


def prepared(spark: SparkSession, tables_dir: str, window: int = 5, interval: str | None = None) -> DataFrame:
    """Feature rows of all series, or of those with one interval."""
    bars = series(spark, tables_dir)
    return FE.prepared_rows(bars if interval is None else bars.filter(F.col("interval") == interval), window)


def run_clean_bars(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the current bar table to ``out_dir/bars``."""
    return write_table(current_bars(spark, tables_dir), f"{out_dir}/bars")


def run_bar_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the bars that price jobs cannot use, with the reason, to ``out_dir/bad_bars``."""
    current = current_bars(spark, tables_dir, ("bar_id", *B.BAR_ID, "close"))
    bad = B.quarantine_bad_bars(current, read_table(spark, tables_dir, "markets"))
    return write_table(bad, f"{out_dir}/bad_bars")


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current vendor bar table: latest delivered version of each bar."""
    return run_clean_bars(spark, tables_dir, new_work_dir(spark, "bars"))


def conflicting_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered with different finite closes."""
    return B.conflicting_bars(read_table(spark, tables_dir, "bars"))


def series_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars per series with first and last open time."""
    return B.series_row_counts(bar_times(spark, tables_dir))


def last_n_bars(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The latest ``n`` bars of every series."""
    return B.last_n_bars(current_bars(spark, tables_dir, (*B.BAR_ID, "close")), n)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars without missing values."""
    return B.drop_incomplete(current_bars(spark, tables_dir))


def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with an unknown market, a missing close or a close of 0 or below."""
    return run_bar_quarantine(spark, tables_dir, new_work_dir(spark, "bad-bars"))


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in 1s and 1h series."""
    return B.bar_gaps(bar_times(spark, tables_dir))


def resample_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily candles rolled up from finer bars."""
    wanted = (*B.BAR_ID, "open", "high", "low", "close", "volume", "quote_volume", "num_trades")
    return B.resample(current_bars(spark, tables_dir, wanted))


def simple_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar simple return of every series."""
    return FE.feature_rows(series(spark, tables_dir), 2).select(
        "symbol", "interval", "open_time", "close", "returns"
    )


def rolling_stats(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Trailing mean and sample deviation of the close over ``n`` bars."""
    return FE.feature_rows(series(spark, tables_dir), n).select(
        "symbol", "interval", "open_time", "close", "rolling_mean", "rolling_std"
    )


def prepare_features(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    """Feature rows where close, return, mean and deviation all exist."""
    return prepared(spark, tables_dir, window).select(
        "symbol", "interval", "open_time", "close", "returns", "rolling_mean", "rolling_std"
    )


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' latest prepared features."""
    return FE.latest_features(prepared(spark, tables_dir))


def approx_daily_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols with a bar per UTC day.

    A HyperLogLog sketch per day (merged map-side); in its small-set mode the
    sketch keeps individual hashes, so small counts come out exact.
    """
    bars = read_table(spark, tables_dir, "bars")
    return bars.groupBy(F.to_date("open_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("symbol", 14)).alias("n_symbols")
    )


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each series' finite bar returns."""
    r = FE.feature_rows(series(spark, tables_dir), 2).filter(is_finite(F.col("returns")))
    q = F.percentile_approx("returns", [0.05, 0.5, 0.95], 10000)
    return (
        r.groupBy("symbol", "interval")
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
        .select(
            "symbol", "interval", "n_returns",
            F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95"),
        )
    )
