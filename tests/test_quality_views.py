"""Cross-source price check and label vocabulary per desk and week."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from candlewick.functions.text import CYCLE_LABELS
from candlewick.plans import notes as PN
from candlewick.plans import quality as PQ

H = timedelta(hours=1)
T = datetime(2024, 3, 1, 10)


def test_quote_candle_gaps_pairs_quote_with_candle_closing_at_its_hour(spark):
    markets = spark.createDataFrame(
        [("ABCUSD", "ABC", "USD"), ("ABCUSDT", "ABC", "USDT"), ("ABCEUR", "ABC", "EUR"),
         ("ABCUSD2", "ABC", "USD"), ("XYZUSD", "XYZ", "USD")],
        "symbol string, base_asset string, quote_asset string",
    )
    quotes = spark.createDataFrame(
        [("ABC", T, 101.0), ("ABC", T + H, 99.0), ("ABC", T + 5 * H, 50.0), ("XYZ", T, None), ("QQQ", T, 1.0)],
        "symbol string, date timestamp_ntz, close double",
    )
    candles = spark.createDataFrame(
        [("ABCUSD", "1h", T - H, 100.0), ("ABCUSD", "1h", T, 100.0), ("ABCUSD", "4h", T + H, 1.0),
         ("ABCUSD2", "1h", T - H, 0.0), ("ABCUSDT", "1h", T - H, 100.0), ("XYZUSD", "1h", T - H, 3.0),
         ("ABCUSD", "1h", T + 9 * H, 7.0)],
        "symbol string, interval string, open_time timestamp_ntz, close double",
    )
    got = {(r.symbol, r.hour): (r.quote_price, r.candle_close, r.gap, r.rel_gap)
           for r in PQ.quote_candle_gaps(quotes, candles, markets).collect()}
    assert got == {
        ("ABCUSD", T): (101.0, 100.0, 1.0, pytest.approx(0.01)),
        ("ABCUSD", T + H): (99.0, 100.0, -1.0, pytest.approx(-0.01)),
        ("ABCUSD2", T): (101.0, 0.0, 101.0, None),
        ("XYZUSD", T): (None, 3.0, None, None),
    }
    wider = PQ.quote_candle_gaps(quotes, candles, markets, ("USD", "USDT"))
    assert {r.symbol for r in wider.collect()} == {"ABCUSD", "ABCUSD2", "ABCUSDT", "XYZUSD"}


def test_spread_covers_markets_in_every_currency_with_a_rate(spark, tmp_path, monkeypatch):
    markets = [(1, "ABCUSD", "ABC", "USD"), (2, "ABCEUR", "ABC", "EUR"), (3, "ABCUSDT", "ABC", "USDT"), (4, "ABCGBP", "ABC", "GBP")]
    rates = [(1, "EUR", T - H, 1.25, T), (2, "EUR", T + H, 9.0, T), (3, "USDT", T, 0.5, T), (4, "GBP", T + H, 2.0, T)]
    candles = [(m[1], "1h", T - H, 80.0) for m in markets]
    tables = {
        "markets": spark.createDataFrame(markets, "market_id long, symbol string, base_asset string, quote_asset string"),
        "quote_rates": spark.createDataFrame(
            rates, "rate_id long, currency string, rate_time timestamp_ntz, usd_per_unit double, published_at timestamp_ntz"
        ),
        "candle_responses": spark.createDataFrame(candles, "symbol string, interval string, open_time timestamp_ntz, close double"),
        "quote_responses": spark.createDataFrame([("ABC", T, 100.0)], "symbol string, date timestamp_ntz, close double"),
    }
    monkeypatch.setattr(PQ, "read_table", lambda spark, folder, name: tables[name])
    monkeypatch.setattr(PQ.candles, "ingest_candles", lambda rows: rows)
    monkeypatch.setattr(PQ.quotes, "ingest_quotes", lambda rows: rows)
    got = {r.symbol: (r.candle_close, r.gap) for r in PQ.quote_vs_candle_spread(spark, str(tmp_path)).collect()}
    assert got == {"ABCUSD": (80.0, 20.0), "ABCEUR": (100.0, 0.0), "ABCUSDT": (40.0, 60.0)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_label_drift_matches_pandas(spark, data_root, name):
    d = os.path.join(data_root, name)
    notes = pd.read_parquet(os.path.join(d, "sentiment_notes.parquet"))
    notes["week"] = (notes["noted_at"] - pd.to_timedelta(notes["noted_at"].dt.weekday, unit="D")).dt.normalize().dt.date
    keys = ["desk", "week", "label"]
    want = notes.groupby(keys, dropna=False).size().rename("n_notes").reset_index()
    want["share"] = want["n_notes"] / want.groupby(["desk", "week"], dropna=False)["n_notes"].transform("sum")
    got = PN.label_drift(spark, d).toPandas()
    assert len(got) == len(want)

    g = {tuple(None if pd.isna(v) else v for v in r[:3]): r[3:] for r in
         got[keys + ["n_notes", "share", "standard"]].itertuples(index=False)}
    for r in want.itertuples(index=False):
        k = tuple(None if pd.isna(v) else v for v in (r.desk, r.week, r.label))
        n, share, standard = g[k]
        assert n == r.n_notes and share == pytest.approx(r.share)
        assert standard == (None if k[2] is None else k[2] in CYCLE_LABELS)
