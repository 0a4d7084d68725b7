"""Drawdown and turnover operators on hand-built account rows.

The rows are cut into chunks of three so that peaks, troughs and ties fall
on both sides of chunk boundaries.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from candlewick.operators import portfolio as PF

import brute

T0 = datetime(2024, 1, 1)
SERIES = {
    # ties at the deepest point: the earlier trough wins
    "TIES": [100, 120, 120, 90, 90, 130, 65, 130, 65, 200],
    # the peak of an earlier chunk sets the deepest fall in a later one
    "CARRY": [100, 150, 140, 120, 125, 130, 90],
    # equal depth against a carried peak and against a peak of its own chunk
    "EVEN": [100, 200, 100, 200, 100],
    # never below a peak
    "RISE": [100, 100, 110, 120],
    "ONE": [100],
}
POSITIONS = {
    "TIES": [0, 1, 1, 0, 1, 1, 0, 0, 1, 1],
    "CARRY": [1, 1, 0, 0, 1, 0, 1],
    "EVEN": [0, 1, 1, 0, 0],
    "RISE": [0, 0, 0, 0],
    "ONE": [1],
}


def _rows():
    out = {}
    for sym, values in SERIES.items():
        pos = POSITIONS[sym]
        out[sym] = [
            dict(symbol=sym, interval="1h", step=i, _chunk=i // 3,
                 open_time=T0 + timedelta(hours=i if sym != "TIES" else 2 * i),
                 portfolio_value=float(v), position=pos[i],
                 executed=pos[i] != (pos[i - 1] if i else 0))
            for i, v in enumerate(values)
        ]
    return out


@pytest.fixture(scope="module")
def account(spark):
    rows = [r for rs in _rows().values() for r in rs]
    schema = ("symbol string, interval string, step long, _chunk long, open_time timestamp_ntz, "
              "portfolio_value double, position int, executed boolean")
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)


def test_drawdowns_match_row_walk(spark, account):
    got = {r["symbol"]: r.asDict() for r in PF.drawdowns(account).collect()}
    for sym, rows in _rows().items():
        want = brute.drawdown(rows)
        for k, v in want.items():
            g = got[sym][k]
            assert (g == pytest.approx(v)) if isinstance(v, float) else g == v, (sym, k, g, v)
    assert got["TIES"]["trough_time"] == T0 + timedelta(hours=12)
    assert got["CARRY"]["peak_time"] == T0 + timedelta(hours=1)
    assert got["EVEN"]["trough_time"] == T0 + timedelta(hours=2)
    assert got["RISE"]["max_drawdown"] == 0.0 and got["RISE"]["trough_time"] is None


def test_turnover_matches_row_walk(spark, account):
    got = {r["symbol"]: r.asDict() for r in PF.turnover(account).collect()}
    for sym, rows in _rows().items():
        want = brute.turnover(rows)
        for k, v in want.items():
            g = got[sym][k]
            assert (g == pytest.approx(v)) if isinstance(v, float) else g == v, (sym, k, g, v)
    assert got["ONE"]["orders_per_day"] is None
    assert got["RISE"]["avg_hold_bars"] is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_risk_report_agrees_with_its_parts(spark, data_root, name):
    import os

    from candlewick.plans import strategies as PT

    d = os.path.join(data_root, name)
    rep = PT.strategy_risk_report(spark, d).toPandas()
    dd = PT.max_drawdown(spark, d).toPandas()
    to = PT.strategy_turnover(spark, d).toPandas()
    keys = ["strategy", "symbol", "interval"]
    parts = dd.merge(to, on=keys)
    assert len(rep) == len(parts) == len(dd) == len(to)
    both = rep.merge(parts, on=keys, suffixes=("", "_p"))
    for c in ("final_value", "max_drawdown", "n_orders", "orders_per_day", "avg_hold_hours"):
        a, b = both[c], both[c + "_p"]
        a, b = a.astype(float), b.astype(float)
        assert (((a - b).abs() <= 1e-9 * b.abs().clip(lower=1)) | (a.isna() & b.isna())).all(), c
    for _, g in rep.groupby(["symbol", "interval"]):
        g = g.sort_values("value_rank")
        assert list(g["value_rank"]) == list(range(1, len(g) + 1))
        assert g["final_value"].is_monotonic_decreasing
    fell = rep["max_drawdown"] > 0
    assert rep.loc[~fell, "return_over_drawdown"].isna().all()
    want = (rep.loc[fell, "final_value"] / 1000.0 - 1) / rep.loc[fell, "max_drawdown"]
    assert ((rep.loc[fell, "return_over_drawdown"] - want).abs() <= 1e-9 * want.abs().clip(lower=1)).all()
