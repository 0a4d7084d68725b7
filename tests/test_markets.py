"""Repaired bars, and the worth of a portfolio against a walk over its accounts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from candlewick.operators import bars as B
from candlewick.plans import markets as PM

T = datetime(2024, 3, 1, 10)
H = timedelta(hours=1)


def test_repair_prefers_usable_vendor_closes(spark):
    def table(rows, more=""):
        schema = "symbol string, interval string, open_time timestamp_ntz, close double, num_trades long" + more
        df = spark.createDataFrame(rows, schema)
        return df.selectExpr("*", *(f"close as {c}" for c in ("open", "high", "low", "volume")))

    vendor = table([
        ("A", "1h", T, 5.0, 1), ("A", "1h", T + H, None, 2), ("A", "1h", T + 2 * H, 0.0, 3),
        ("A", "1h", T + 3 * H, float("nan"), 4), ("A", "1s", T + 4 * H, 9.0, 5),
    ])
    polled = T + 9 * H
    service = table([
        ("A", "1h", T, 6.0, 10, T + H, polled), ("A", "1h", T + H, 7.0, 20, T + 2 * H, polled),
        ("A", "1h", T + 2 * H, 8.0, 30, polled, polled), ("A", "1h", T + 5 * H, 9.0, 60, T + 6 * H, polled),
        ("A", "4h", T + 6 * H, 9.0, 70, T + 7 * H, polled), ("A", "1h", T + 3 * H, -1.0, 40, T + 4 * H, polled),
    ], ", close_time timestamp_ntz, requested_at timestamp_ntz")
    got = {(r.open_time - T) // H: (r.source, r.close, r.num_trades) for r in B.repair(vendor, service).collect()}
    assert got == {
        0: ("vendor", 5.0, 1), 1: ("service", 7.0, 20), 2: ("none", None, 3), 3: ("none", None, 4), 5: ("service", 9.0, 60),
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_portfolio_matches_walk_over_accounts(spark, data_root, tmp_path, name):
    out = str(tmp_path / "portfolio")
    got = PM.run_portfolio(spark, os.path.join(data_root, name), out).orderBy("day").collect()
    left_out = {r.symbol for r in spark.read.parquet(f"{out}/left_out").collect()}
    accounts = {}
    for r in spark.read.parquet(f"{out}/accounts").orderBy("open_time").collect():
        if r.symbol not in left_out:
            accounts.setdefault(r.symbol, []).append(r)
    symbols = {r.symbol for r in spark.read.parquet(f"{out}/repaired_bars").select("symbol").distinct().collect()}
    assert accounts and symbols == accounts.keys() | left_out and not accounts.keys() & left_out
    assert [r.day for r in got] == sorted({r.open_time.date() for rows in accounts.values() for r in rows})
    for day in got[:: max(len(got) // 20, 1)] + got[-1:]:
        value = hold = n_long = 0
        for rows in accounts.values():
            last = next((r for r in reversed(rows) if r.open_time.date() <= day.day), None)
            rate = last.usd_rate / rows[0].usd_rate if last else 1
            value += 1000 / len(accounts) * (last.growth if last else 1) * rate
            hold += 1000 / len(accounts) * (last.close / rows[0].close if last else 1) * rate
            n_long += last.position if last else 0
        assert (day.portfolio_value, day.hold_value, day.n_long) == (pytest.approx(value), pytest.approx(hold), n_long)
