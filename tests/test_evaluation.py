"""Choice of parameters, luck, correlations and learned calls, each against a plain loop."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import brute
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import evaluation as E
from candlewick.operators import grid as G
from candlewick.plans import markets as PM
from candlewick.plans import models as PL

T = datetime(2024, 3, 1)
H = timedelta(hours=1)
SERIES = "symbol string, interval string, open_time timestamp_ntz, close double"


def walk(seed, n, start=100.0):
    steps = np.random.default_rng(seed).normal(0, 0.01, n)
    return [float(x) for x in start * np.exp(np.cumsum(steps))]


def month_ends(series, grid):
    """Last account value of each (symbol, grid row) and month, by a loop over bars."""
    out = defaultdict(dict)
    for symbol, rows in series.items():
        for g in grid:
            prep = brute.prepared(rows, g["feature_window"])
            sig = brute.signals(prep, g["short_window"], g["long_window"])
            for p, a in zip(prep, brute.trade(sig, [brute.upper(s["signal"]) for s in sig], g["initial_cash"]), strict=True):
                out[symbol, g["grid_id"]][p["open_time"].date().replace(day=1)] = a["portfolio_value"]
    return out


def test_walk_forward_equals_a_loop_and_never_looks_ahead(spark, small_chunks):
    grid = [
        dict(grid_id=i, short_window=s, long_window=w, feature_window=f, initial_cash=c)
        for i, s, w, f, c in [(3, 2, 5, 3, 500.0), (4, 3, 8, 3, 1000.0), (5, 2, 5, 4, 70.0), (6, 2, 5, 3, 1000.0)]
    ]
    times = [T + i * 11 * H for i in range(400)]
    rows = [(s, "1h", t, c) for s, seed in (("A", 1), ("B", 2)) for t, c in zip(times, walk(seed, len(times)), strict=True)]
    rows = [r for r in rows if not (r[0] == "B" and r[2].month == 5)]
    got = {(r.symbol, r.month): r for r in G.walk_forward(spark.createDataFrame(rows, SERIES), grid).collect()}
    series = {s: [(t, c) for x, _, t, c in rows if x == s] for s in "AB"}
    ends = month_ends(series, grid)
    value, seen = {"A": 1000.0, "B": 1000.0}, 0
    for symbol, month in sorted({(s, m) for (s, _), months in ends.items() for m in months}):
        taking = []
        for g in grid:
            months = ends[symbol, g["grid_id"]]
            before = [v for m, v in sorted(months.items()) if m < month]
            if before and month in months:
                taking.append((before[-1] / g["initial_cash"], g["grid_id"], months[month] / before[-1]))
        if not taking:
            assert (symbol, month) not in got
            continue
        seen += 1
        best = max(t[0] for t in taking)
        _, chosen, growth = min((t for t in taking if t[0] >= best * (1 - 1e-9)), key=lambda t: t[1])
        value[symbol] *= growth
        r = got[symbol, month]
        assert r.grid_id == chosen
        assert (r.growth, r.best_growth, r.value) == pytest.approx((growth, max(t[2] for t in taking), value[symbol]))
    assert seen == len(got) > 8
    changed = [(s, i, t, c if t < datetime(2024, 7, 1) else 300 - c) for s, i, t, c in rows]
    later = G.walk_forward(spark.createDataFrame(changed, SERIES), grid).collect()
    assert all(r.grid_id == got[r.symbol, r.month].grid_id for r in later if r.month <= datetime(2024, 7, 1).date())


def test_luck_equals_a_loop_over_all_shifts(spark):
    rng = np.random.default_rng(3)
    rows = [(s, i, c, int(rng.integers(0, 2)) if s != "flat" else 0) for s, n in (("A", 90), ("B", 7), ("two", 2), ("flat", 5), ("one", 1))
            for i, c in enumerate(walk(n, n))]
    found = E.luck_shares(spark.createDataFrame(rows, "symbol string, step long, close double, position int").repartition(3))
    got = {r.symbol: tuple(r)[1:] for r in found.collect()}
    want = {}
    for symbol in ("A", "B", "two", "flat"):
        close, held = zip(*((c, p) for s, _, c, p in rows if s == symbol), strict=True)
        n = len(close) - 1
        earned = [math.prod(close[i + 1] / close[i] for i in range(n) if held[(i + k) % n]) for k in range(n)]
        share = sum(e >= earned[0] * (1 - 1e-9) for e in earned) / n
        want[symbol] = pytest.approx((n, 1000 * earned[0], share))
    assert got == want


def test_correlations_equal_a_loop_over_pairs(spark, monkeypatch):
    monkeypatch.setattr(E, "SYMBOLS_PER_BLOCK", 3)
    monkeypatch.setattr(E, "HOURS_PER_BLOCK", 50)
    rng = np.random.default_rng(4)
    closes = {s: dict(enumerate(walk(i, 200))) for i, s in enumerate("ABCDEFÄ")}
    closes["doubling"] = {i: 2.0**i for i in range(200)}
    closes["tripling"] = {i: 3.0**i * (1 + 1e-5 * (i % 3)) for i in range(40)}
    closes["still"] = dict.fromkeys(range(200), 5.0)
    closes["short"] = {0: 1.0, 1: 2.0, 7: 3.0}
    for symbol in "ABC":
        closes[symbol] = {h: None if rng.random() < 0.1 else c for h, c in closes[symbol].items() if rng.random() < 0.9}
    rows = [(s, T + h * H, c) for s, series in closes.items() for h, c in series.items()]
    bars = spark.createDataFrame(rows, "symbol string, open_time timestamp_ntz, close double")
    returns = E.hourly_returns(bars)
    got = {(r.symbol_a, r.symbol_b): (r.n_hours, r.correlation) for r in E.correlations(returns, E.pair_sums(returns)).collect()}
    moves = {s: {h: c / p[h - 1] - 1 for h, c in p.items() if c and p.get(h - 1)} for s, p in closes.items()}
    want = {}
    for a in closes:
        for b in closes:
            common = sorted(moves[a].keys() & moves[b].keys())
            if a < b and len(common) >= 2:
                x, y = ([moves[s][h] for h in common] for s in (a, b))
                varied = min(x) < max(x) and min(y) < max(y)
                want[a, b] = (len(common), pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9) if varied else None)
    assert got == want
    assert E.pair_sums(returns.limit(0)).count() == 0


def test_learned_calls_never_look_ahead(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    start, changed_from = "2024-07-01 00:00:00", datetime(2024, 10, 1)
    first = PL.run_learned_signal(spark, tables, str(tmp_path / "first")).collect()
    bars = spark.read.parquet(f"{tables}/bars.parquet")
    later = bars.withColumn("close", F.when(F.col("open_time") >= changed_from, F.col("close") * (1 + F.rand(1))).otherwise(F.col("close")))
    later.write.parquet(str(tmp_path / "tables" / "bars.parquet"))
    spark.read.parquet(f"{tables}/candle_responses.parquet").write.parquet(str(tmp_path / "tables" / "candle_responses.parquet"))
    second = PL.run_learned_signal(spark, str(tmp_path / "tables"), str(tmp_path / "second")).collect()

    def calls(rows):
        return {(r.symbol, r.open_time): r.predicted for r in rows if r.open_time < changed_from}

    assert calls(first) == calls(second) and calls(first)
    prepared = spark.read.parquet(str(tmp_path / "first" / "features")).filter(F.col("open_time") >= F.lit(start).cast("timestamp_ntz"))
    assert len(first) == prepared.count()
    for _, rows in pd.DataFrame([r.asDict() for r in first]).sort_values("open_time").groupby("symbol"):
        rows = rows.to_dict("records")
        for got, want in zip(rows, brute.trade(rows, [r["predicted"].upper() for r in rows]), strict=True):
            assert got["portfolio_value"] == pytest.approx(want["portfolio_value"])
            assert got["hold_value"] == pytest.approx(1000 * got["close"] / rows[0]["close"])


def test_jobs_run_on_tables_with_odd_rows(spark, data_root):
    for job in (PM.walk_forward_backtest, PM.crossover_luck_test, PM.return_correlations):
        rows = job(spark, os.path.join(data_root, "odd"))
        assert rows.count() > 0
