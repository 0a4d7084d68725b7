"""Batch merges of newly landed responses into the current candle and price tables.

Responses are split into batches by ``requested_at`` and merged in order;
each batch's failed responses go to a quarantine table, and one batch is
merged a second time to show that a repeat changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources import candles, quotes
from candlewick.sources import keyed as K
from candlewick.sources.tables import read_table
from candlewick.session import new_work_dir

CANDLE_KEY = ("symbol", "interval", "open_time")
QUOTE_KEY = ("symbol", "date")
FAILURE_KEY = ("source", "response_id")
# Poll order: the later request wins, then the larger response id.
POLL_ORDER = ("requested_at", "response_id")


def batch_bounds(responses: DataFrame, n_batches: int) -> list:
    """``n_batches - 1`` cut points of ``requested_at`` (approximate quantiles, a few values)."""
    if n_batches <= 1:
        return []
    secs = responses.select(F.unix_micros(F.col("requested_at").cast("timestamp")).alias("us"))
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = secs.approxQuantile("us", probs, 0.001)
    return sorted(set(int(c) for c in cuts))


def split_batches(responses: DataFrame, n_batches: int) -> list[DataFrame]:
    """Consecutive, non-overlapping batches of responses by ``requested_at``."""
    us = F.unix_micros(F.col("requested_at").cast("timestamp"))
    edges = [None, *batch_bounds(responses, n_batches), None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us >= lo)
        if hi is not None:
            cond = cond & (us < hi)
        out.append(responses.filter(cond))
    return out


def merge_candle_batch(batch: DataFrame, table: str, quarantine: str) -> None:
    """Merge one batch of candle responses into the candle table; quarantine its failures."""
    classified = candles.classify(batch)
    failed = classified.filter(F.col("reason").isNotNull()).select(
        F.lit("candles").alias("source"), "response_id", "symbol", "reason", "detail"
    )
    K.upsert(failed, quarantine, FAILURE_KEY, ("response_id",), K.bucket_part("response_id", buckets=8))
    fields = [f for f in candles.CANDLE_FIELDS if f not in ("open_time", "ignore")]
    cur = candles.current_candles(candles.candle_rows(classified, fields))
    K.upsert(cur, table, CANDLE_KEY, POLL_ORDER, K.month_part(F.col("open_time")))


def merge_quote_batch(batch: DataFrame, table: str, quarantine: str) -> None:
    """Merge one batch of quote responses into the price table; quarantine its failures."""
    classified = quotes.classify(batch)
    failed = classified.filter(F.col("reason").isNotNull()).select(
        F.lit("quotes").alias("source"), "response_id", "symbol", "reason", "detail"
    )
    K.upsert(failed, quarantine, FAILURE_KEY, ("response_id",), K.bucket_part("response_id", buckets=8))
    cur = quotes.current_quotes(quotes.quote_rows(classified))
    K.upsert(cur, table, QUOTE_KEY, POLL_ORDER, K.month_part(F.col("date")))


def run_candle_merges(spark: SparkSession, tables_dir: str, out_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge all candle responses batch by batch (repeating the last batch) and return the table."""
    resp = read_table(spark, tables_dir, "candle_responses")
    batches = split_batches(resp, n_batches)
    table, quarantine = f"{out_dir}/candles", f"{out_dir}/quarantine"
    for b in [*batches, batches[-1]]:
        merge_candle_batch(b, table, quarantine)
    return K.read_current(spark, table).select(*candles.INGEST_COLUMNS)


def run_quote_merges(spark: SparkSession, tables_dir: str, out_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge all quote responses batch by batch (repeating the last batch) and return the table."""
    resp = read_table(spark, tables_dir, "quote_responses")
    batches = split_batches(resp, n_batches)
    table, quarantine = f"{out_dir}/prices", f"{out_dir}/quarantine"
    for b in [*batches, batches[-1]]:
        merge_quote_batch(b, table, quarantine)
    return K.read_current(spark, table).select(*quotes.QUOTE_COLUMNS)


def upsert_candle_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candle table after merging the landed responses in requested_at batches."""
    return run_candle_merges(spark, tables_dir, new_work_dir(spark, "candle-merge"))


def upsert_quote_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly price table after merging the landed responses in requested_at batches."""
    return run_quote_merges(spark, tables_dir, new_work_dir(spark, "quote-merge"))
