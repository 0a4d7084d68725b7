"""Jobs over the landed replies of the two price services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import materialize, new_work_dir
from candlewick.sources import candles, quotes
from candlewick.sources import prices as P
from candlewick.sources.tables import read_table, write_table


def decode_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per candle of every good candle response."""
    return candles.decode_candles(read_table(spark, tables_dir, "candle_responses"))


def decode_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per quote of every good quote response."""
    return quotes.decode_quotes(read_table(spark, tables_dir, "quote_responses"))


def payload_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response of either service that cannot be decoded, with the reason."""
    c = candles.failed_candle_responses(read_table(spark, tables_dir, "candle_responses"))
    q = quotes.failed_quote_responses(read_table(spark, tables_dir, "quote_responses"))
    return c.unionByName(q)


def run_candle_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the current candle table to ``out_dir/candles`` and failed responses to ``out_dir/quarantine``."""
    classified = materialize(candles.classify(read_table(spark, tables_dir, "candle_responses")).drop("payload"))
    write_table(candles.failures(classified), f"{out_dir}/quarantine")
    return write_table(candles.candle_table(classified), f"{out_dir}/candles")


def run_quote_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the hourly price table to ``out_dir/prices`` and failed responses to ``out_dir/quarantine``."""
    classified = materialize(quotes.classify(read_table(spark, tables_dir, "quote_responses")).drop("payload"))
    write_table(quotes.failures(classified), f"{out_dir}/quarantine")
    return write_table(quotes.quote_table(classified), f"{out_dir}/prices")


def ingest_candle_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current candle table keyed by symbol, interval and open time."""
    return run_candle_ingest(spark, tables_dir, new_work_dir(spark, "candle-ingest"))


def ingest_quote_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current hourly price table keyed by asset and UTC time."""
    return run_quote_ingest(spark, tables_dir, new_work_dir(spark, "quote-ingest"))


def provisional_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles still open when polled, and whether a later poll delivered them again."""
    return candles.provisional_candles(read_table(spark, tables_dir, "candle_responses"))


def load_prices(spark: SparkSession, tables_dir: str, source: str = "quotes") -> DataFrame:
    """(symbol, date, close) from the named source."""
    return P.load_prices(spark, tables_dir, source)
