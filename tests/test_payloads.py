"""Payload classification and decoding against Python's own JSON reader."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timezone

import pandas as pd
import pytest

from candlewick.sources import candles


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    try:
        f = float(x)
    except (TypeError, ValueError):
        return None
    return f if math.isfinite(f) else None


def _ms(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and x.strip().lstrip("-").isdigit():
        return int(x)
    return None


def candle_reason(p):
    if p is None:
        return "missing_payload", None
    try:
        v = json.loads(p)
    except ValueError:
        return "invalid_json", None
    if isinstance(v, dict) and "code" in v and v["code"] not in (None, 0, False):
        return "service_error", v.get("msg")
    if not isinstance(v, list):
        return "unexpected_shape", None
    if any(not isinstance(e, list) or len(e) != 12 for e in v):
        return "wrong_field_count", None
    return None, None


def quote_reason(p):
    if p is None:
        return "missing_payload"
    try:
        v = json.loads(p)
    except ValueError:
        return "invalid_json"
    data = v.get("data") if isinstance(v, dict) else None
    q = data.get("quotes") if isinstance(data, dict) else None
    return None if isinstance(q, list) else "unexpected_shape"


def iso_utc(s):
    if not isinstance(s, str):
        return None
    try:
        t = datetime.fromisoformat(s.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_candle_classification_and_rows(spark, tables):
    resp = pd.read_parquet(os.path.join(tables, "candle_responses.parquet"))
    df = spark.read.parquet(os.path.join(tables, "candle_responses.parquet"))
    got = {r.response_id: (r.reason, r.detail) for r in candles.failed_candle_responses(df).collect()}
    want, rows = {}, []
    for r in resp.itertuples():
        reason, detail = candle_reason(r.payload)
        if reason:
            want[r.response_id] = (reason, detail if reason == "service_error" else None)
            continue
        for e in json.loads(r.payload):
            ms = _ms(e[0])
            if ms is not None:
                rows.append((r.response_id, pd.Timestamp(ms, unit="ms").to_pydatetime(), _num(e[4])))
    assert got == want
    dec = [(x.response_id, x.date, x.close) for x in candles.decode_candles(df).collect()]
    assert sorted(dec, key=str) == sorted(rows, key=str)


def test_hand_made_candle_payloads(spark):
    # Made-up payloads covering each failure reason and odd values.
    good = '[[1704067200000,"2280","2290","2275","2281.5","10",1704070799999,"22815",7,"4","9126","0"]]'
    rows = [
        (1, good), (2, "[]"), (3, '{"code":-1121,"msg":"bad symbol"}'), (4, '[[1704067200000,"2280"]]'),
        (5, '[[1704067200000,"1"'), (6, "<html>busy</html>"), (7, None), (8, '{"code":0,"msg":"fine"}'),
        (9, '[[1704067200000,"1","1","1","NaN","1",1704070799999,"1",1,"1","1","0"]]'),
        (10, '[[1704067200000,1,1,1,2281.5,1,1704070799999,1,1,1,1,"0"]]'),
        (11, '[[1704067200000,"1","1","1","-","1",1704070799999,"1",1,"1","1","0"],[1.5,"1","1","1","3","1",1,"1",1,"1","1","0"]]'),
    ]
    df = spark.createDataFrame(
        [(i, "ABCUSDT", "1h", 100, datetime(2024, 1, 2), 200, p) for i, p in rows],
        "response_id bigint, symbol string, interval string, row_limit int, requested_at timestamp_ntz, http_status int, payload string",
    )
    reasons = {r.response_id: (r.reason, r.detail) for r in candles.failed_candle_responses(df).collect()}
    assert reasons == {
        3: ("service_error", "bad symbol"), 4: ("wrong_field_count", None), 5: ("invalid_json", None),
        6: ("invalid_json", None), 7: ("missing_payload", None), 8: ("unexpected_shape", None),
    }
    dec = {(r.response_id, r.date, r.close) for r in candles.decode_candles(df).collect()}
    t = datetime(2024, 1, 1)
    assert dec == {(1, t, 2281.5), (9, t, None), (10, t, 2281.5), (11, t, None)}


def test_ingest_latest_poll_wins(spark, tables):
    resp = spark.read.parquet(os.path.join(tables, "candle_responses.parquet"))
    cur = candles.ingest_candles(resp)
    assert cur.count() == cur.select("symbol", "interval", "open_time").distinct().count()
    dec = candles.decode_candles(resp)
    latest = dec.groupBy("symbol", "interval", "date").agg({"requested_at": "max"}).collect()
    want = {(r[0], r[1], r[2]): r[3] for r in latest}
    got = {(r.symbol, r.interval, r.open_time): r.requested_at for r in cur.collect()}
    assert got == want
