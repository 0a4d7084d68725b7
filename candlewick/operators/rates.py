"""Amounts in US dollars, at the rate that held at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import is_finite
from candlewick.operators import series as S
from candlewick.session import chunk_rows, materialize

MINUTE = 60


def quote_assets(markets: DataFrame) -> DataFrame:
    """The quote asset of every symbol; if several markets share a symbol, the smallest market_id counts."""
    return markets.groupBy("symbol").agg(F.min_by("quote_asset", "market_id").alias("quote_asset"))


def rates_at(times: DataFrame, rates: DataFrame) -> DataFrame:
    """``usd_rate`` for each row of ``times`` (currency, time): the latest usable rate up to that time.

    Of several rates for one time the one published last counts, then the largest
    rate_id.  Rates and times are merged into one timeline per currency, along
    which the latest rate is carried in chunks, so a busy currency fills many tasks.
    """
    value = F.col("usd_per_unit")
    current = (
        rates.filter(is_finite(value) & (value > 0))
        .groupBy("currency", F.col("rate_time").alias("time"))
        .agg(F.max_by(value, F.struct("published_at", "rate_id")).alias("_rate"))
    )
    asked = times.select("currency", "time", F.lit(None).cast("double").alias("_rate"), F.lit(1).alias("_asked"))
    timeline = current.withColumn("_asked", F.lit(0)).unionByName(asked)
    rows = S.add_row_index(timeline, ["currency"], ["time", "_asked"], S.time_bucket(F.col("time"), MINUTE))
    rows = S.assign_chunks(rows, "idx", chunk_rows(times.sparkSession))
    return S.running(rows, ["currency"], "idx", "_rate", "usd_rate").filter("_asked = 1").select("currency", "time", "usd_rate")


def with_usd_rate(rows: DataFrame, time: str, rates: DataFrame) -> DataFrame:
    """Add ``usd_rate``: dollars for one unit of ``quote_asset`` at ``time``, NULL if no rate is known by then."""
    rows = materialize(rows)
    asked = rows.filter("quote_asset != 'USD'").select(F.col("quote_asset").alias("currency"), F.col(time).alias("time"))
    found = rates_at(asked.dropna().distinct(), rates)
    joined = rows.join(found, (F.col("quote_asset") == F.col("currency")) & (F.col(time) == F.col("time")), "left")
    rate = F.when(F.col("quote_asset") == "USD", 1.0).otherwise(F.col("usd_rate"))
    return joined.select(*rows.columns, rate.alias("usd_rate"))
