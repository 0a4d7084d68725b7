"""Grid verdicts and parameter sweeps against direct loops."""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
import pytest

from candlewick.operators import grid as G
from candlewick.plans import sweeps as PW
from candlewick.session import checkpoint_dir

import brute
from test_bar_pipeline import _compare


def _verdict(r):
    if r.strategy not in ("crossover", "momentum", "cyclic"):
        return "unknown_strategy"
    if pd.isna(r.initial_cash) or r.initial_cash <= 0:
        return "bad_cash"
    if pd.isna(r.feature_window) or r.feature_window < 2:
        return "bad_window"
    if r.strategy == "crossover" and (
        pd.isna(r.short_window) or pd.isna(r.long_window) or r.short_window < 1 or r.short_window >= r.long_window
    ):
        return "bad_window"
    return "ok" if r.active else "inactive"


@pytest.fixture(scope="module")
def case(data_root):
    d = os.path.join(data_root, "sf0.01")
    grid = pd.read_parquet(os.path.join(d, "strategy_grid.parquet"))
    ser = brute.series(brute.clean(pd.read_parquet(os.path.join(d, "bars.parquet"))))
    return d, grid, ser


def test_grid_check(spark, case):
    d, grid, _ = case
    got = {r.grid_id: r.verdict for r in PW.strategy_grid_check(spark, d).collect()}
    assert got == {r.grid_id: _verdict(r) for r in grid.itertuples()}


def test_crossover_sweep(spark, case, small_chunks):
    d, grid, ser = case
    got = PW.crossover_window_sweep(spark, d).toPandas()
    want = []
    for g in grid.itertuples():
        if g.strategy != "crossover" or _verdict(g) != "ok":
            continue
        for (sym, itv), rows in ser.items():
            prep = brute.prepared(rows, int(g.feature_window))
            if not prep or not all(p["close"] > 0 for p in prep):
                continue
            sig = brute.signals(prep, int(g.short_window), int(g.long_window))
            acc = brute.trade(sig, [brute.upper(s["signal"]) for s in sig], g.initial_cash)
            want.append(dict(grid_id=g.grid_id, symbol=sym, interval=itv,
                             final_value=acc[-1]["portfolio_value"], n_trades=sum(a["executed"] for a in acc)))
    _compare(got, want, ["grid_id", "symbol", "interval"], ["final_value", "n_trades"])


def test_momentum_sweep(spark, case):
    d, grid, ser = case
    got = PW.momentum_window_sweep(spark, d).toPandas()
    want = []
    for g in grid.itertuples():
        if g.strategy != "momentum" or _verdict(g) != "ok":
            continue
        for (sym, itv), rows in ser.items():
            prep = brute.prepared(rows, int(g.feature_window))
            if not prep or not all(p["close"] > 0 for p in prep):
                continue
            sig = brute.signals(prep)
            acc = brute.trade(sig, [brute.upper(s["lagged_signal"]) for s in sig], g.initial_cash)
            calls = [(s["lagged_signal"], s["returns"]) for s in sig if s["lagged_signal"] in ("buy", "sell")]
            correct = sum((c == "buy" and r > 0) or (c == "sell" and r < 0) for c, r in calls)
            want.append(dict(grid_id=g.grid_id, symbol=sym, interval=itv, final_value=acc[-1]["portfolio_value"],
                             correct=correct, total=len(calls), accuracy=correct / len(calls) if calls else 0.0))
    _compare(got, want, ["grid_id", "symbol", "interval"], ["final_value", "correct", "total", "accuracy"])


def _written(spark, tmp_path, sweep, rows, found_rows):
    """Bytes that a sweep of 3000 bars leaves in the checkpoint folder."""
    spark.range(3000).selectExpr(
        "'A' AS symbol", "'1h' AS interval", "timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, 0, id) AS open_time",
        "100 + 20 * sin(id / 9) AS close",
    ).write.mode("overwrite").parquet(str(tmp_path / "series"))
    folder = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    size = lambda: sum(f.stat().st_size for f in Path(folder).rglob("*") if f.is_file())
    before = size()
    found = sweep(spark.read.parquet(str(tmp_path / "series")), rows)
    assert found.count() == found_rows
    return size() - before


@pytest.mark.parametrize("sweep", [G.crossover_sweep, G.momentum_sweep, G.walk_forward])
def test_bars_are_not_written_again_for_each_parameter_set(spark, tmp_path, sweep):
    checkpoint_dir(spark)
    rows = [dict(grid_id=i, feature_window=5, short_window=2 + i, long_window=30, initial_cash=100.0 + i) for i in range(20)]
    # 3000 hours from January on end in May: four months with results before them.
    many, one = (4, 4) if sweep is G.walk_forward else (20, 1)
    assert _written(spark, tmp_path, sweep, rows, many) < 1.5 * _written(spark, tmp_path, sweep, rows[:1], one)
