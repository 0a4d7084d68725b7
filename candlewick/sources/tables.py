"""Declared schemas of the landed tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "markets": (
        "market_id bigint, symbol string, base_asset string, quote_asset string, "
        "venue string, status string, display_name string, tick_size double, "
        "listed_at timestamp_ntz, delisted_at timestamp_ntz"
    ),
    "bars": (
        "bar_id bigint, symbol string, interval string, open_time timestamp_ntz, "
        "open double, high double, low double, close double, volume double, "
        "close_time timestamp_ntz, quote_volume double, num_trades int, "
        "taker_buy_base_volume double, taker_buy_quote_volume double, "
        "ingested_at timestamp_ntz"
    ),
    "candle_responses": (
        "response_id bigint, symbol string, interval string, row_limit int, "
        "requested_at timestamp_ntz, http_status int, payload string"
    ),
    "quote_responses": (
        "response_id bigint, symbol string, convert_to string, interval string, "
        "quote_count int, requested_at timestamp_ntz, http_status int, payload string"
    ),
    "sentiment_notes": (
        "note_id bigint, symbol string, noted_at timestamp_ntz, received_at timestamp_ntz, "
        "desk string, label string, text string"
    ),
    "quote_rates": (
        "rate_id bigint, currency string, rate_time timestamp_ntz, usd_per_unit double, "
        "published_at timestamp_ntz"
    ),
    "strategy_grid": (
        "grid_id bigint, strategy string, short_window int, long_window int, "
        "feature_window int, initial_cash double, active boolean"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a landed table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema (no inference)."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it as stored."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
