"""Keyed tables survive stops, empty batches and repeats; jobs write all of their tables."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.plans import bars as PB
from candlewick.plans import ingest as PI
from candlewick.plans import merge as PM
from candlewick.plans import signals as PS
from candlewick.plans import strategies as PT
from candlewick.sources import candles
from candlewick.sources import keyed as K
from candlewick.sources.tables import schema_of
from candlewick.streaming import bars as SB
from candlewick.streaming import ingest as SI

START = datetime(2024, 1, 1)


def _merge(spark, rows, path):
    df = spark.createDataFrame(rows, "k int, v string, t int")
    K.upsert(df, path, ("k",), ("t",), F.col("k") % 3)


def _content(spark, path):
    return {r.k: r.v for r in K.read_current(spark, path).collect()}


def test_an_interrupted_merge_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(K, "COMPACT_AFTER", 5)
    path = str(tmp_path / "table")
    _merge(spark, [], path)
    assert _content(spark, path) == {}
    _merge(spark, [(1, "a", 1), (2, "b", 1), (2, "old", 0)], path)
    _merge(spark, [(2, "c", 2)], path)
    stopped = K.batch_folders(spark, path)[-1]
    os.rename(f"{stopped}/_SUCCESS", f"{stopped}/_started")  # as if the job had died while writing
    assert _content(spark, path) == {1: "a", 2: "b"}
    for _ in range(3):  # the batch comes again, and again
        _merge(spark, [(2, "c", 2), (3, "d", 1)], path)
        assert _content(spark, path) == {1: "a", 2: "c", 3: "d"}
    assert len(K.batch_folders(spark, path)) == 1  # compacted
    _merge(spark, [(1, "late", 0)], path)
    assert _content(spark, path) == {1: "a", 2: "c", 3: "d"}


def _responses(spark, folder, name, payloads):
    """Landed replies with made-up payloads."""
    rows = spark.range(len(payloads)).select(F.get(F.lit(payloads), F.col("id").cast("int")).alias("payload"), "id")
    schema = schema_of(name)
    given = {"response_id": F.col("id"), "payload": F.col("payload"), "symbol": F.lit("ZAVO"), "interval": F.lit("1h"),
             "requested_at": F.lit(START + timedelta(days=9)).cast("timestamp_ntz")}
    rows.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)).write.parquet(
        f"{folder}/{name}.parquet")


def _candle(ms, close):
    return [ms, "1", "1", "1", close, "1", ms + 3_599_999, "1", 1, "1", "1", "0"]


def test_only_bad_responses_give_empty_tables(spark, tmp_path):
    landed = str(tmp_path / "landed")
    bad = ["[]<html>x", "{} {}", None, "", "[1"]
    for name in ("candle_responses", "quote_responses"):
        _responses(spark, landed, name, bad)
    for i, job in enumerate((PM.run_candle_merges, PM.run_quote_merges, SI.run_candle_stream, SI.run_quote_stream,
                             PI.run_candle_ingest, PI.run_quote_ingest)):
        out = str(tmp_path / str(i))
        assert job(spark, landed, out).count() == 0
        failed = spark.read.parquet(f"{out}/quarantine") if i > 3 else K.read_current(spark, f"{out}/quarantine")
        reasons = {r.response_id: r.reason for r in failed.collect()}
        assert reasons == {0: "invalid_json", 1: "invalid_json", 2: "missing_payload", 3: "invalid_json", 4: "invalid_json"}


@pytest.fixture
def few_bars(spark, tmp_path):
    """Eight rising bars of one series, landed in four files; too few for any crossover."""
    landed = str(tmp_path / "landed")
    schema = schema_of("bars")
    for k in range(4):
        rows = []
        for i in (2 * k, 2 * k + 1):
            at = START + timedelta(hours=i)
            given = {"bar_id": i, "symbol": "ZAVOUSDT", "interval": "1h", "open_time": at, "close": 10.0 + i, "ingested_at": at}
            rows.append(tuple(given.get(f) for f in schema.fieldNames()))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{landed}/bars.parquet")
    market = {"market_id": 1, "symbol": "ZAVOUSDT"}
    markets = schema_of("markets")
    spark.createDataFrame([tuple(market.get(f) for f in markets.fieldNames())], markets).write.parquet(f"{landed}/markets.parquet")
    return landed


def test_small_micro_batches(spark, few_bars, tmp_path):
    alerts = SB.run_alert_stream(spark, few_bars, str(tmp_path / "alerts"), max_files_per_trigger=1)
    assert alerts.count() == 0 == PS.signal_markers(spark, few_bars).count()
    account = SB.run_equity_stream(spark, few_bars, str(tmp_path / "equity"), max_files_per_trigger=1).collect()
    assert [(r.as_of, r.portfolio_value) for r in account] == [(START + timedelta(hours=7), 1000.0)]


def test_bar_jobs_write_their_tables(spark, few_bars, tmp_path):
    out = str(tmp_path / "out")
    assert PB.run_clean_bars(spark, few_bars, out).count() == 8 == spark.read.parquet(f"{out}/bars").count()
    assert PB.run_bar_quarantine(spark, few_bars, out).count() == 0 == spark.read.parquet(f"{out}/bad_bars").count()
    bars = spark.read.parquet(f"{few_bars}/bars.parquet")
    zero = bars.filter("bar_id = 6").withColumns({"bar_id": F.lit(99).cast("long"), "close": F.lit(0.0),
                                                  "ingested_at": F.lit(START + timedelta(days=1)).cast("timestamp_ntz")})
    zero.select(*B.BAR_COLUMNS).write.mode("append").parquet(f"{few_bars}/bars.parquet")
    assert PT.run_cyclic_backtest(spark, few_bars, out).count() == 0
    rejected = spark.read.parquet(f"{out}/rejected_series").collect()
    assert [(r.symbol, r.n_bad) for r in rejected] == [("ZAVOUSDT", 1)]


def test_daily_symbols_of_many(spark, tmp_path):
    schema = schema_of("bars")
    given = {"symbol": F.concat(F.lit("S"), F.col("id") % 5000), "open_time": F.expr("timestamp_ntz'2024-01-01' + make_interval(0,0,0,cast(id / 5000 as int))")}
    spark.range(100_000).select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)).write.parquet(
        str(tmp_path / "bars.parquet"))
    found = [r.n_symbols for r in PB.approx_daily_symbols(spark, str(tmp_path)).collect()]
    assert len(found) == 20 and all(abs(n - 5000) < 150 for n in found)
