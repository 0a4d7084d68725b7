"""Merges and streaming jobs end equal to the batch results, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.plans import bars as PB
from candlewick.plans import ingest as PI
from candlewick.plans import merge as PM
from candlewick.plans import notes as PN
from candlewick.plans import signals as PS
from candlewick.plans import strategies as PT
from candlewick.sources import keyed as K
from candlewick.streaming import bars as SB
from candlewick.streaming import ingest as SI
from candlewick.streaming import notes as SN


def _rows(df, cols=None):
    cols = cols or sorted(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _same(a, b, cols=None):
    cols = cols or sorted(a.columns)
    assert _rows(a, cols) == _rows(b, cols)


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.01")


def _land(spark, src, dst, name, parts, order):
    """Copy a table into ``parts`` files, appended one by one in ``order``."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    df = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(*order)))
    for k in range(1, parts + 1):
        df.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(
            os.path.join(dst, f"{name}.parquet"))


def test_merges_equal_ingest(spark, src, tmp_path):
    got = PM.run_candle_merges(spark, src, str(tmp_path / "c"), n_batches=4)
    _same(got, PI.ingest_candle_responses(spark, src))
    got = PM.run_quote_merges(spark, src, str(tmp_path / "q"), n_batches=4)
    _same(got, PI.ingest_quote_responses(spark, src))


def test_ingest_streams_survive_restart(spark, src, tmp_path):
    full = str(tmp_path / "landed")
    for name, order in (("candle_responses", ["response_id"]), ("quote_responses", ["response_id"])):
        _land(spark, src, full, name, 3, order)
    out_c, out_q = str(tmp_path / "c"), str(tmp_path / "q")
    SI.run_candle_stream(spark, full, out_c, max_files_per_trigger=1)
    SI.run_candle_stream(spark, full, out_c, max_files_per_trigger=1)  # restart: nothing new
    _same(SI.run_candle_stream(spark, full, out_c), PI.ingest_candle_responses(spark, src))
    _same(SI.run_quote_stream(spark, full, out_q, max_files_per_trigger=1), PI.ingest_quote_responses(spark, src))


def test_bar_streams_survive_restart(spark, src, tmp_path):
    landed = str(tmp_path / "landed")
    bars = spark.read.parquet(os.path.join(src, "bars.parquet"))
    spark.read.parquet(os.path.join(src, "markets.parquet")).write.parquet(os.path.join(landed, "markets.parquet"))
    win = Window.orderBy("ingested_at", "bar_id")
    staged = bars.withColumn("_k", F.ntile(4).over(win))
    outs = {k: str(tmp_path / k) for k in ("feat", "alerts", "equity", "quar")}
    for k in range(1, 5):
        staged.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(
            os.path.join(landed, "bars.parquet"))
        if k in (2, 4):  # stop after two files, then restart with the rest landed
            feat = SB.run_latest_features_stream(spark, landed, outs["feat"], max_files_per_trigger=1)
            alerts = SB.run_alert_stream(spark, landed, outs["alerts"], max_files_per_trigger=1)
            equity = SB.run_equity_stream(spark, landed, outs["equity"], max_files_per_trigger=1)
            quar = SB.run_quarantine_stream(spark, landed, outs["quar"], max_files_per_trigger=1)
    _same(feat, PB.latest_features(spark, src))
    _same(alerts, PS.signal_markers(spark, src))
    _same(quar, PB.quarantine_bad_bars(spark, src))
    last = PT.crossover_backtest(spark, src).groupBy("symbol", "interval").agg(
        F.max_by(F.struct(F.col("open_time").alias("as_of"), "position", "units", "cash", "portfolio_value"),
                 "open_time").alias("a")).select("symbol", "interval", "a.*")
    _same(equity, last, ["symbol", "interval", "as_of", "position"])
    g = {(r.symbol, r.interval): r.portfolio_value for r in equity.collect()}
    w = {(r.symbol, r.interval): r.portfolio_value for r in last.collect()}
    assert g.keys() == w.keys() and all(abs(g[k] - w[k]) <= 1e-9 * abs(w[k]) for k in w)


def test_note_stream_exactly_once(spark, src, tmp_path):
    landed = str(tmp_path / "landed")
    _land(spark, src, landed, "sentiment_notes", 3, ["received_at", "note_id"])
    out = str(tmp_path / "notes")
    SN.run_note_action_stream(spark, landed, out, max_files_per_trigger=1)
    got = SN.run_note_action_stream(spark, landed, out, max_files_per_trigger=1)
    assert got.count() == got.select("note_id").distinct().count()
    s = PN.sentiment_summary(spark, src).select("note_id", F.col("action").alias("label_action"))
    t = PN.text_action(spark, src).select("note_id", F.col("action").alias("text_action"))
    _same(got.select("note_id", "label_action", "text_action"), s.join(t, "note_id"))


def test_latest_features_stream_reads_history_when_tail_has_no_features(spark, src, tmp_path):
    landed = str(tmp_path / "landed")
    bars = spark.read.parquet(os.path.join(src, "bars.parquet"))
    cur = PB.clean_bars(spark, src)
    longest = cur.groupBy("symbol", "interval").count().orderBy(F.desc("count"), "symbol", "interval").first()
    one = cur.filter((F.col("symbol") == longest["symbol"]) & (F.col("interval") == longest["interval"]))
    # later corrections (made up for the test) set the last 80 closes to missing,
    # so the latest features move back beyond the re-read tail of 64 bars
    last80 = one.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("open_time")))).filter("_r <= 80")
    fix = (
        last80.drop("_r")
        .withColumn("close", F.lit(None).cast("double"))
        .withColumn("bar_id", F.col("bar_id") + F.lit(10_000_000_000))
        .withColumn("ingested_at", F.timestamp_add("DAY", F.lit(400), F.col("ingested_at")))
        .select(*bars.columns)
    )
    bars.coalesce(1).write.parquet(os.path.join(landed, "bars.parquet"))
    out = str(tmp_path / "feat")
    SB.run_latest_features_stream(spark, landed, out, max_files_per_trigger=1)
    fix.coalesce(1).write.mode("append").parquet(os.path.join(landed, "bars.parquet"))
    got = SB.run_latest_features_stream(spark, landed, out, max_files_per_trigger=1)
    want = PB.latest_features(spark, landed)
    _same(got, want)
    moved = want.filter((F.col("symbol") == longest["symbol"]) & (F.col("interval") == longest["interval"]))
    assert moved.count() == 1


def test_tail_of_each_series_gives_its_latest_features(spark, src, tmp_path):
    from candlewick.functions.timefmt import interval_seconds
    from candlewick.operators import bars as B
    from candlewick.operators import features as FE

    state = str(tmp_path / "state")
    SB.merge_bars(spark.read.parquet(os.path.join(src, "bars.parquet")), state)
    want = PB.latest_features(spark, src)
    span = interval_seconds(F.col("interval")) * F.lit(SB.TAIL_BARS)
    cutoffs = want.select("symbol", "interval", F.timestamp_add("SECOND", -span, F.col("as_of")).alias("_cutoff"))
    tail = SB.current_series_tail(spark, state, cutoffs)
    assert tail.count() < PB.clean_bars(spark, src).count()
    got = FE.latest_features(FE.prepared_rows(B.price_series(tail)))
    # every series the tail serves gets exactly the batch row; the others
    # (too few bars in the tail, e.g. sparse series) are left to the full read
    served = want.join(got.select("symbol", "interval"), ["symbol", "interval"], "left_semi")
    _same(got, served)
    assert got.count() >= want.count() // 2
    short = tail.groupBy("symbol", "interval").count().filter("count < 5")
    assert served.count() + short.count() >= want.count()


def test_alerts_from_a_tail_equal_batch_alerts(spark, src, tmp_path):
    state = str(tmp_path / "state")
    SB.merge_bars(spark.read.parquet(os.path.join(src, "bars.parquet")), state)
    cur = PB.clean_bars(spark, src)
    # pretend a micro-batch delivered each series' last 30 bars
    w = Window.partitionBy("symbol", "interval").orderBy(F.desc("open_time"))
    since = (
        cur.withColumn("_r", F.row_number().over(w)).filter("_r <= 30")
        .groupBy("symbol", "interval").agg(F.min("open_time").alias("_since"))
    )
    alerts, served = SB.alerts_since(spark, state, since)
    assert served.count() >= 1
    want = (
        PS.signal_markers(spark, src)
        .join(served, ["symbol", "interval"])
        .filter(F.col("open_time") >= F.col("_since"))
        .drop("_since")
    )
    _same(alerts, want)


def test_equity_stream_restarts_accounts_from_stored_curve(spark, src, tmp_path):
    landed = str(tmp_path / "landed")
    bars = spark.read.parquet(os.path.join(src, "bars.parquet"))
    cur = PB.clean_bars(spark, src)
    # later corrections (made up for the test) move the last 30 closes of every series by 1%
    w = Window.partitionBy("symbol", "interval").orderBy(F.desc("open_time"))
    fix = (
        cur.withColumn("_r", F.row_number().over(w)).filter("_r <= 30").drop("_r")
        .withColumn("close", F.col("close") * F.lit(1.01))
        .withColumn("bar_id", F.col("bar_id") + F.lit(10_000_000_000))
        .withColumn("ingested_at", F.timestamp_add("DAY", F.lit(400), F.col("ingested_at")))
        .select(*bars.columns)
    )
    bars.coalesce(1).write.parquet(os.path.join(landed, "bars.parquet"))
    out = str(tmp_path / "equity")
    SB.run_equity_stream(spark, landed, out, max_files_per_trigger=1)
    fix.coalesce(1).write.mode("append").parquet(os.path.join(landed, "bars.parquet"))
    got = SB.run_equity_stream(spark, landed, out, max_files_per_trigger=1)
    acc = PT.crossover_backtest(spark, landed)
    want = acc.groupBy("symbol", "interval").agg(
        F.max_by(F.struct(F.col("open_time").alias("as_of"), "position", "units", "cash", "portfolio_value"),
                 "open_time").alias("a")
    ).select("symbol", "interval", "a.*")
    g = {(r.symbol, r.interval): r for r in got.collect()}
    wnt = {(r.symbol, r.interval): r for r in want.collect()}
    assert set(g) == set(wnt)
    for k, r in wnt.items():
        assert g[k].as_of == r.as_of and g[k].position == r.position, k
        for c in ("units", "cash", "portfolio_value"):
            assert g[k][c] == pytest.approx(r[c], rel=1e-9), (k, c)
    curve = K.read_current(spark, os.path.join(out, "curve"), live="portfolio_value")
    assert curve.count() == acc.count()


def test_only_rows_that_new_results_may_replace_are_found(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.sql(
        "select symbol, '1h' as interval, timestamp_ntz'2024-01-31 22:00' + make_interval(0, 0, 0, 0, id) as open_time, "
        "if(id = 3, null, 'buy') as signal, 0L as _epoch from range(5) cross join values ('A'), ('B'), ('C') as t(symbol)"
    )
    K.upsert(rows, table, ("symbol", "interval", "open_time"), ("_epoch",), SB._state_part())
    since = spark.sql("select 'A' as symbol, '1h' as interval, timestamp_ntz'2024-02-01 00:00' as _since")
    whole = spark.sql("select 'B' as symbol, '1h' as interval")
    found = [(r.symbol, r.open_time.hour) for r in SB.replaceable_rows(spark, table, since, whole, "signal").collect()]
    assert sorted(found) == [("A", 0), ("A", 2), ("B", 0), ("B", 2), ("B", 22), ("B", 23)]
    none = SB.replaceable_rows(spark, table, since.limit(0), whole.limit(0), "signal")
    assert none.isEmpty()
