"""Honest backtests, exponential averages, loss limits and backfill plans, each against a plain loop."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import brute
import numpy as np
import pandas as pd
import pytest

from candlewick.operators import deliveries as D
from candlewick.operators import exponential as X
from candlewick.operators import limits as L
from candlewick.plans import risk as PR
from candlewick.plans import strategies as PS

T = datetime(2024, 3, 1)
H = timedelta(hours=1)
BARS = "bar_id long, symbol string, interval string, open_time timestamp_ntz, close double, ingested_at timestamp_ntz"


def random_deliveries(seed, n=130):
    """Made-up bars of two symbols: some late, corrected, missing, delivered early or delivered twice."""
    rng = np.random.default_rng(seed)
    rows = []
    for symbol in "AB":
        for i in range(n):
            if rng.random() < 0.05:
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                late = rng.choice([0, 0, 0, 1, 30, 90, -5])
                close = rng.choice([100 + float(rng.normal()), 100.0, 0.0, None, math.nan], p=[0.9, 0.05, 0.02, 0.02, 0.01])
                row = (len(rows), symbol, "1h", T + i * H, close, T + (i + 1 + int(late)) * H)
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def known_regime(rows, symbol, at):
    """Build the series again from what had arrived, and look at its last prepared row."""
    known = pd.DataFrame([r for r in rows if r[1] == symbol and r[5] <= at], columns=[c.split()[0] for c in BARS.split(", ")])
    series = brute.series(brute.clean(known)).get((symbol, "1h"), [])
    prep = brute.prepared(series)
    return brute.signals(prep)[-1] if prep else {"short_ma": None, "long_ma": None}


@pytest.mark.parametrize(("seed", "span", "look_back"), [(1, 16, 24), (2, 50, 30), (3, 4096, 240)])
def test_averages_are_those_of_the_bars_known_by_then(spark, seed, span, look_back):
    rows = random_deliveries(seed)
    asked = [(s, T + i * H, i) for s in "ABC" for i in range(-2, 140)]
    decisions = spark.createDataFrame(asked, "symbol string, decided_at timestamp_ntz, n int")
    deliveries = D.hourly_deliveries(spark.createDataFrame(rows, BARS))
    got = D.known_averages(decisions, deliveries, span_hours=span, look_back_hours=look_back).collect()
    assert sorted((r.symbol, r.decided_at, r.n) for r in got) == sorted(asked)
    for r in got:
        want = known_regime(rows, r.symbol, r.decided_at)
        for name in ("short_ma", "long_ma"):
            assert r[name] == (None if want[name] is None else pytest.approx(want[name])), (r, want)


def test_point_in_time_backtest_trades_the_known_regime(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = PR.point_in_time_backtest(spark, tables).toPandas().sort_values(["symbol", "open_time"])
    hindsight = PS.crossover_backtest(spark, tables).filter("interval = '1h'").toPandas().set_index(["symbol", "open_time"])
    assert len(got) == len(hindsight) > 0
    want = hindsight["portfolio_value"].loc[list(zip(got["symbol"], got["open_time"], strict=True))]
    assert got["hindsight_value"].to_numpy() == pytest.approx(want.to_numpy())
    for _, rows in got.groupby("symbol"):
        rows = rows.to_dict("records")
        for r, a in zip(rows, brute.trade(rows, [r["action"] for r in rows]), strict=True):
            assert (r["position"], r["executed"]) == (a["position"], a["executed"])
            assert r["portfolio_value"] == pytest.approx(a["portfolio_value"])


def sized_account(closes):
    """The sizing rules, row by row."""
    value, average, out = 1000.0, {}, []
    for i, c in enumerate(closes):
        r = c / closes[i - 1] - 1 if i else None
        if i:
            value *= 1 + out[-1]["exposure"] * r
        for name, x, n in (("short_average", c, 5), ("long_average", c, 20), ("s", r, 20), ("u", r, 500)):
            if x is not None:
                x = x * x if name in "su" else x
                average[name] = average[name] + 2 / (n + 1) * (x - average[name]) if name in average else x
        swing, usual = (math.sqrt(average[k]) if i else None for k in "su")
        leads = average["short_average"] > average["long_average"] * (1 + 1e-9)
        exposure = 0.0 if not leads else 1.0 if swing == 0 else min(usual / swing, 1)
        out.append({
            "close": c, "short_average": average["short_average"], "long_average": average["long_average"], "swing": swing,
            "usual_swing": usual, "exposure": exposure, "portfolio_value": value, "hold_value": 1000 * c / closes[0],
        })
    return out


def test_sized_accounts_match_a_loop_over_rows(spark, small_chunks):
    rng = np.random.default_rng(5)
    series = {
        "walk": [float(x) for x in 100 * np.exp(np.cumsum(rng.normal(0, 0.01, 90)))],
        "flat": [7.0] * 20, "one": [3.0], "two": [3.0, 4.0], "jump": [1.0] * 8 + [1e6] + [1.0] * 8,
    }
    rows = [(s, "1h", T + i * H, c) for s, closes in series.items() for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp_ntz, close double")
    got = {(r.symbol, (r.open_time - T) // H): r for r in X.swing_sized_accounts(df).collect()}
    assert len(got) == len(rows)
    for symbol, closes in series.items():
        for i, want in enumerate(sized_account(closes)):
            for name, value in want.items():
                assert got[symbol, i][name] == (None if value is None else pytest.approx(value, rel=1e-9)), (symbol, i, name)
    assert X.swing_sized_accounts(df.limit(0)).count() == 0


def test_loss_limits_rank_the_past(spark):
    rng = np.random.default_rng(6)
    rows = [(s, T + int(i) * H, float(round(rng.normal(), 1))) for s in "AB" for i in range(300) if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "symbol string, open_time timestamp_ntz, returns double")
    got = {(r.symbol, r.open_time): r for r in L.loss_limits(df, hours=72, least=20, per_group=50).collect()}
    for symbol, at, value in rows:
        past = sorted(r for s, t, r in rows if s == symbol and at - 72 * H <= t < at)
        assert ((symbol, at) in got) == (len(past) >= 20)
        if len(past) >= 20:
            r = got[symbol, at]
            below, upto = sum(p < r.loss_limit for p in past), sum(p <= r.loss_limit for p in past)
            aim, slack = 0.05 * len(past), 0.01 * len(past) + 1
            assert r.n_past == len(past) and r.loss_limit in past and r.broken == (value < r.loss_limit)
            assert below + 1 <= aim + slack and upto >= aim - slack


def test_requests_cover_all_missing_hours(spark):
    rng = np.random.default_rng(7)
    present = {s: [0, *(i for i in range(1, 400) if rng.random() < share), 400] for s, share in (("A", 0.97), ("B", 0.3), ("C", 1.1), ("D", 0))}
    gaps = [(s, T + a * H, T + b * H) for s, hours in present.items() for a, b in zip(hours, hours[1:], strict=False) if b > a + 1]
    df = spark.createDataFrame(gaps, "symbol string, gap_after timestamp_ntz, gap_before timestamp_ntz")
    got = sorted(tuple(r) for r in L.fewest_requests(df, 30).collect())
    want = []
    for s, hours in present.items():
        missing = sorted(set(range(401)) - set(hours))
        while missing:
            fetched = [h for h in missing if h < missing[0] + 30]
            want.append((s, T + fetched[0] * H, T + fetched[-1] * H, len(fetched)))
            missing = missing[len(fetched):]
    assert got == sorted(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_run_on_landed_tables(spark, data_root, tmp_path, name):
    tables = os.path.join(data_root, name)
    limits = PR.run_loss_limits(spark, tables, str(tmp_path / "limits"))
    shares = spark.read.parquet(str(tmp_path / "limits/broken_shares"))
    assert shares.count() == limits.select("symbol").distinct().count()
    requests = PR.backfill_requests(spark, tables)
    assert requests.filter("n_missing < 1 or n_missing > 100 or last_missing < start_time").count() == 0
    sized = PR.risk_sized_backtest(spark, tables)
    assert sized.filter("exposure < 0 or exposure > 1 or portfolio_value is null").count() == 0
