"""Reference-data checks across the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import rates as R
from candlewick.sources import candles, quotes
from candlewick.sources.tables import read_table

# Which market column each table's symbol refers to.
SYMBOL_REFERENCE = (
    ("bars", "symbol"),
    ("candle_responses", "symbol"),
    ("quote_responses", "base_asset"),
    ("sentiment_notes", "symbol"),
)


def unmatched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols (as stored) that match no listed market, with the number of rows carrying them."""
    markets = read_table(spark, tables_dir, "markets")
    parts = []
    for table, ref in SYMBOL_REFERENCE:
        known = markets.select(F.col(ref).alias("symbol")).distinct()
        counts = (
            read_table(spark, tables_dir, table)
            .filter(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parts.append(counts.join(known, "symbol", "left_anti").select(F.lit(table).alias("source"), "symbol", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quote_candle_gaps(
    quote_table: DataFrame, candle_table: DataFrame, markets: DataFrame, quote_assets: tuple[str, ...] | None = ("USD",)
) -> DataFrame:
    """Quote price against candle close per market and hour.

    ``quote_table`` is the current hourly price table (``symbol`` is the base
    asset, ``date``, ``close``), ``candle_table`` the current candle table.
    A quote stamped at hour H is compared with the hourly candle that closes
    at H (opened at H - 1h).  An asset is matched to every listed market whose
    base asset it is and whose quote asset is in ``quote_assets`` (None: any).  Hours that
    only one service covers are left out.  Both large inputs meet in one
    equi-join on (market, hour); the market list is joined to the quotes.
    """
    listed = markets if quote_assets is None else markets.filter(F.col("quote_asset").isin(*quote_assets))
    m = listed.select("symbol", "base_asset")
    q = quote_table.select(
        F.col("symbol").alias("base_asset"), F.col("date").alias("hour"), F.col("close").alias("quote_price")
    )
    c = candle_table.filter(F.col("interval") == "1h").select(
        "symbol",
        F.timestamp_add("HOUR", F.lit(1), F.col("open_time")).alias("hour"),
        F.col("close").alias("candle_close"),
    )
    gap = F.col("quote_price") - F.col("candle_close")
    rel = F.when(F.col("candle_close") > 0, F.col("quote_price") / F.col("candle_close") - F.lit(1.0))
    return (
        q.join(m, "base_asset")
        .join(c, ["symbol", "hour"])
        .select("symbol", "base_asset", "hour", "quote_price", "candle_close", gap.alias("gap"), rel.alias("rel_gap"))
    )


def closes_in_usd(candle_table: DataFrame, markets: DataFrame, rates: DataFrame) -> DataFrame:
    """Hourly candles with their close in US dollars, at the rate that held when they closed.

    Candles of unlisted symbols, and those that closed before their currency's first rate, are left out.
    """
    hourly = candle_table.filter(F.col("interval") == "1h").join(R.quote_assets(markets), "symbol")
    closed = hourly.withColumn("closed_at", F.timestamp_add("HOUR", F.lit(1), F.col("open_time")))
    rated = R.with_usd_rate(closed, "closed_at", rates).filter("usd_rate is not null")
    return rated.withColumn("close", F.col("close") * F.col("usd_rate")).select(*candle_table.columns)


def quote_vs_candle_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and hour, the quote service's USD price against the candle close in USD.

    Both services price the same asset; a large or persistent gap points to a
    stale poll, a wrong market mapping or a bad delivery.  Closes in other
    currencies are converted, so every market with a known rate is compared.
    """
    markets = read_table(spark, tables_dir, "markets")
    candle_table = candles.ingest_candles(read_table(spark, tables_dir, "candle_responses"))
    return quote_candle_gaps(
        quotes.ingest_quotes(read_table(spark, tables_dir, "quote_responses")),
        closes_in_usd(candle_table, markets, read_table(spark, tables_dir, "quote_rates")),
        markets,
        None,
    )
