"""Streaming ingest of landed candle and quote responses into current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans.merge import merge_candle_batch, merge_quote_batch
from candlewick.session import new_work_dir
from candlewick.sources import candles, quotes
from candlewick.sources import keyed as K
from candlewick.streaming.common import read_stream, run_micro_batches


def run_candle_stream(spark: SparkSession, tables_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream candle responses into ``out_dir/candles`` (failures to ``out_dir/quarantine``).

    Each micro-batch is merged so that the latest poll wins per candle; a
    replayed micro-batch changes nothing.  Returns the candle table.
    """
    table, quarantine = f"{out_dir}/candles", f"{out_dir}/quarantine"
    stream = read_stream(spark, tables_dir, "candle_responses", max_files_per_trigger)
    run_micro_batches(stream, lambda b, _e: merge_candle_batch(b, table, quarantine), f"{out_dir}/_checkpoint")
    return K.read_current(spark, table).select(*candles.INGEST_COLUMNS)


def run_quote_stream(spark: SparkSession, tables_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream quote responses into ``out_dir/prices`` (failures to ``out_dir/quarantine``)."""
    table, quarantine = f"{out_dir}/prices", f"{out_dir}/quarantine"
    stream = read_stream(spark, tables_dir, "quote_responses", max_files_per_trigger)
    run_micro_batches(stream, lambda b, _e: merge_quote_batch(b, table, quarantine), f"{out_dir}/_checkpoint")
    return K.read_current(spark, table).select(*quotes.QUOTE_COLUMNS)


def stream_candle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current candle table after streaming every landed candle response."""
    return run_candle_stream(spark, tables_dir, new_work_dir(spark, "candle-stream"))


def stream_quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current hourly price table after streaming every landed quote response."""
    return run_quote_stream(spark, tables_dir, new_work_dir(spark, "quote-stream"))
