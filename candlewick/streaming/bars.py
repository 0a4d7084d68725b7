"""Streaming jobs over the vendor bar file.

Each micro-batch is first merged into a current-bars state table (latest
delivery wins per bar, as in the batch cleaning step).  Jobs whose result
depends on a whole series then recompute only the series the micro-batch
touched, reading their current bars from the state table (partitions are
pruned by series bucket), and upsert the new rows.  Rows that stop being
valid become tombstones, so the final tables equal the batch results over
the whole file whatever the batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.text import action_target, upper_action
from candlewick.functions.timefmt import interval_seconds
from candlewick.operators import bars as B
from candlewick.operators import features as FE
from candlewick.operators import portfolio as PF
from candlewick.operators import signals as SG
from candlewick.plans.strategies import crossover_account
from candlewick.session import materialize, new_work_dir
from candlewick.sources import keyed as K
from candlewick.sources.tables import read_table
from candlewick.streaming.common import read_stream, run_micro_batches

SERIES = ("symbol", "interval")
STATE_BUCKETS = 64
# Bar intervals before a series' last features that a micro-batch re-reads first.
TAIL_BARS = 64
# Prepared rows a crossover signal looks back over (the long moving average).
ALERT_WARMUP = 20
# Order of bar deliveries: the latest ingestion wins, then the larger bar id.
DELIVERY_ORDER = ("ingested_at", "bar_id")


def _state_part() -> F.Column:
    return K.bucket_part(*SERIES, buckets=STATE_BUCKETS) * 1_000_000 + K.month_part(F.col("open_time"))


def merge_bars(batch: DataFrame, state: str) -> None:
    """Merge a micro-batch of bar deliveries into the current-bars state table."""
    K.upsert(batch.select(*B.BAR_COLUMNS), state, B.BAR_ID, DELIVERY_ORDER, _state_part())


def touched_series(batch: DataFrame) -> DataFrame:
    return batch.select(*SERIES).distinct()


def current_series_bars(spark: SparkSession, state: str, touched: DataFrame) -> DataFrame:
    """Current bars of the touched series only (state partitions pruned by bucket)."""
    buckets = [r[0] for r in touched.select(K.bucket_part(*SERIES, buckets=STATE_BUCKETS)).distinct().collect()]
    cur = K.read_current(spark, state, where=F.floor(F.col(K.PART) / 1_000_000).isin(buckets))
    return cur.join(touched, list(SERIES), "left_semi")


def current_series_tail(spark: SparkSession, state: str, cutoffs: DataFrame) -> DataFrame:
    """Rows of some series from a per-series cutoff time on.

    Reads the current-bars state, or another table partitioned the same way.  ``cutoffs`` holds (symbol, interval,
    _cutoff).  Partitions are pruned by series bucket and by month (from the
    earliest cutoff, one value brought to the driver); rows are then cut per
    series.
    """
    buckets = [r[0] for r in cutoffs.select(K.bucket_part(*SERIES, buckets=STATE_BUCKETS)).distinct().collect()]
    low = cutoffs.agg(F.min("_cutoff")).first()[0]
    cur = K.read_current(
        spark,
        state,
        where=F.floor(F.col(K.PART) / 1_000_000).isin(buckets)
        & (F.pmod(F.col(K.PART), F.lit(1_000_000)) >= K.month_part(F.lit(low).cast("timestamp_ntz"))),
    )
    return (
        cur.join(cutoffs, list(SERIES))
        .filter(F.col("open_time") >= F.col("_cutoff"))
        .drop("_cutoff")
    )


def replaceable_rows(spark: SparkSession, table: str, since: DataFrame, whole: DataFrame, live: str) -> DataFrame:
    """Keys of stored rows that new results may replace, reading only the series and months concerned.

    These are the rows from ``_since`` on of the series in ``since``, and all rows of the series in ``whole``.
    """
    tail = current_series_tail(spark, table, since.withColumnRenamed("_since", "_cutoff"))
    rows = tail.unionByName(current_series_bars(spark, table, whole))
    return rows.filter(F.col(live).isNotNull()).select(*B.BAR_ID)


def _per_series_upsert(rows: DataFrame, touched: DataFrame, out: str, live: str, epoch: int) -> None:
    """Upsert one row per touched series; a touched series without a row becomes a tombstone."""
    full = touched.join(rows, list(SERIES), "left").withColumn("_epoch", F.lit(epoch).cast("bigint"))
    K.upsert(full, out, SERIES, ("_epoch",), K.bucket_part(*SERIES, buckets=16))


def run_latest_features_stream(spark, tables_dir, out_dir, max_files_per_trigger=None) -> DataFrame:
    """Keep every series' latest prepared features current as bars stream in."""
    state, out = f"{out_dir}/state", f"{out_dir}/latest_features"

    def latest_of(bars: DataFrame) -> DataFrame:
        return FE.latest_features(FE.prepared_rows(B.price_series(bars)))

    def process(batch: DataFrame, epoch: int) -> None:
        merge_bars(batch, state)
        touched = touched_series(batch)
        # The latest prepared row of a series lies in any time suffix that
        # holds a prepared row: rows prepared in a suffix are prepared in the
        # whole series, and no later row exists.  So a series already in the
        # output is first recomputed from TAIL_BARS intervals before its last
        # as_of; only series without one, or whose tail holds no prepared
        # row (e.g. recent closes corrected to missing), read their history.
        latest = None
        if K.table_exists(spark, out):
            prev = K.read_current(spark, out, live="as_of").select(*SERIES, "as_of")
            span = interval_seconds(F.col("interval")) * F.lit(TAIL_BARS)
            cutoffs = (
                touched.join(prev, list(SERIES))
                .select(*SERIES, F.timestamp_add("SECOND", -span, F.col("as_of")).alias("_cutoff"))
                .filter(F.col("_cutoff").isNotNull())
            )
            cutoffs = materialize(cutoffs)
            if not cutoffs.isEmpty():
                latest = materialize(latest_of(current_series_tail(spark, state, cutoffs)))
        rest = touched if latest is None else touched.join(latest, list(SERIES), "left_anti")
        full = latest_of(current_series_bars(spark, state, rest))
        latest = full if latest is None else latest.unionByName(full)
        _per_series_upsert(latest, touched, out, "as_of", epoch)

    run_micro_batches(read_stream(spark, tables_dir, "bars", max_files_per_trigger), process, f"{out_dir}/_checkpoint")
    return K.read_current(spark, out, live="as_of").drop("_epoch")


CURVE_SCHEMA = (
    "symbol string, interval string, open_time timestamp_ntz, close double, position int, "
    "units double, cash double, portfolio_value double, _epoch bigint"
)
CURVE_COLUMNS = ("open_time", "close", "position", "units", "cash", "portfolio_value")


def _curve_part() -> F.Column:
    return _state_part()


def run_equity_stream(spark, tables_dir, out_dir, max_files_per_trigger=None) -> DataFrame:
    """Keep each series' current crossover-strategy account as bars stream in.

    The per-bar account (equity curve) is kept as state.  For a series whose
    tail signals are exact from the micro-batch's earliest bar on (see
    ``alerts_since``), the account is restarted at the last prepared bar
    before that bar, from its stored position and value, and only the curve
    from that bar on is replaced.  Other series (new ones, or a close of 0 or
    below in the tail, which rejects the whole series) are recomputed whole.
    """
    state, curve, out = f"{out_dir}/state", f"{out_dir}/curve", f"{out_dir}/accounts"
    curve_schema = spark.createDataFrame([], CURVE_SCHEMA).schema

    def whole(series: DataFrame) -> DataFrame:
        cur = current_series_bars(spark, state, series)
        return crossover_account(SG.signal_frame(FE.prepared_rows(B.price_series(cur)))).select(*SERIES, *CURVE_COLUMNS)

    def restarted(since: DataFrame) -> DataFrame:
        sig, served = tail_signals(spark, state, since)
        old = current_series_tail(spark, curve, _cutoffs(served))
        seeds = (
            old.filter(F.col("portfolio_value").isNotNull())
            .join(served, list(SERIES))
            .filter(F.col("open_time") < F.col("_since"))
            .groupBy(*SERIES)
            .agg(F.max_by(F.struct(F.col("open_time").alias("_seed_time"), F.col("position").alias("_seed_pos"),
                                   F.col("portfolio_value").alias("_seed_value")), "open_time").alias("_s"))
            .select(*SERIES, "_s.*")
        )
        rows = sig.join(seeds, list(SERIES)).filter(F.col("open_time") >= F.col("_seed_time"))
        is_seed = F.col("open_time") == F.col("_seed_time")
        target = F.when(is_seed, F.col("_seed_pos")).otherwise(action_target(F.col("signal")))
        acct = PF.trade(rows.withColumn("action", upper_action(F.col("signal"))), target, F.col("_seed_value"))
        # a series whose seed is not among the tail's prepared rows is left to the whole path
        has_seed = acct.filter(is_seed).select(*SERIES)
        return acct.join(has_seed, list(SERIES), "left_semi").join(served, list(SERIES)).select(
            *SERIES, *CURVE_COLUMNS, "_since"
        )

    def process(batch: DataFrame, epoch: int) -> None:
        merge_bars(batch, state)
        touched = batch.groupBy(*SERIES).agg(F.min("open_time").alias("_since"))
        if K.table_exists(spark, curve):
            tail = materialize(restarted(touched))
            done = tail.select(*SERIES, "_since").distinct()
        else:
            tail = done = None
        rest = touched.select(*SERIES) if done is None else touched.join(done, list(SERIES), "left_anti").select(*SERIES)
        full = materialize(whole(rest))
        accounts = full if tail is None else full.unionByName(tail.drop("_since"))
        last = accounts.groupBy(*SERIES).agg(
            F.max_by(F.struct(F.col("open_time").alias("as_of"), "position", "units", "cash", "portfolio_value"),
                     "open_time").alias("_a")
        ).select(*SERIES, "_a.*")
        # curve rows that may have changed: all of a wholly recomputed series,
        # from _since on for a restarted one (the seed row itself is unchanged)
        new = full if tail is None else full.unionByName(
            tail.filter(F.col("open_time") >= F.col("_since")).drop("_since")
        )
        if K.table_exists(spark, curve):
            old = replaceable_rows(spark, curve, done, rest, "portfolio_value")
            gone = old.join(new, [*SERIES, "open_time"], "left_anti")
            for c in CURVE_COLUMNS[1:]:
                gone = gone.withColumn(c, F.lit(None).cast(curve_schema[c].dataType))
            new = new.unionByName(gone)
        K.upsert(new.withColumn("_epoch", F.lit(epoch).cast("bigint")), curve, B.BAR_ID, ("_epoch",), _curve_part())
        _per_series_upsert(last, touched.select(*SERIES), out, "as_of", epoch)

    run_micro_batches(read_stream(spark, tables_dir, "bars", max_files_per_trigger), process, f"{out_dir}/_checkpoint")
    return K.read_current(spark, out, live="as_of").drop("_epoch")


def _cutoffs(since: DataFrame) -> DataFrame:
    span = interval_seconds(F.col("interval")) * F.lit(TAIL_BARS)
    return since.select(*SERIES, F.timestamp_add("SECOND", -span, F.col("_since")).alias("_cutoff")).filter(
        F.col("_cutoff").isNotNull()
    )


def tail_signals(spark: SparkSession, state: str, since: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signal rows of a tail of each series, and the series whose tail is exact from ``_since`` on.

    See ``alerts_since``.  The rows keep ``step``, ``_chunk`` and
    ``prev_close`` so that an account can be traded on them.
    """
    sig = materialize(SG.signal_frame(FE.prepared_rows(B.price_series(current_series_tail(spark, state, _cutoffs(since))))))
    exact_from = sig.filter(F.col("step") == ALERT_WARMUP).select(*SERIES, F.col("open_time").alias("_exact_from"))
    served = since.join(exact_from, list(SERIES)).filter(F.col("_exact_from") <= F.col("_since")).select(*SERIES, "_since")
    return sig, materialize(served)


def alerts_since(spark: SparkSession, state: str, since: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Crossover alerts of some series from a per-series time on, read from a tail.

    ``since`` holds (symbol, interval, _since): the earliest bar a
    micro-batch delivered.  Signals before it cannot have changed.  Bars from
    TAIL_BARS intervals earlier are re-read; in that suffix every prepared
    row is a prepared row of the whole series, and a signal depends on the
    ALERT_WARMUP prepared rows before it, so signals from the suffix's
    prepared row ALERT_WARMUP on are exact.  Returns the alerts at or after
    ``_since`` of the series where that row comes no later than ``_since``,
    and those series (with ``_since``); the others need their whole history.
    """
    sig, served = tail_signals(spark, state, since)
    alerts = (
        sig.join(served, list(SERIES))
        .filter((F.col("open_time") >= F.col("_since")) & F.col("signal").isin("buy", "sell"))
        .select(*SERIES, "open_time", "close", "signal")
    )
    return alerts, served


def run_alert_stream(spark, tables_dir, out_dir, max_files_per_trigger=None) -> DataFrame:
    """Raise crossover alerts as bars stream in, withdrawing alerts later bars invalidate.

    A series already in the output is recomputed from a tail before the
    earliest bar of the micro-batch (see ``alerts_since``), and only its
    alerts from that bar on are replaced; other series are recomputed whole.
    """
    state, out = f"{out_dir}/state", f"{out_dir}/alerts"

    def whole(touched: DataFrame) -> DataFrame:
        cur = current_series_bars(spark, state, touched)
        return (
            SG.signal_frame(FE.prepared_rows(B.price_series(cur)))
            .filter(F.col("signal").isin("buy", "sell"))
            .select(*SERIES, "open_time", "close", "signal")
        )

    def process(batch: DataFrame, epoch: int) -> None:
        merge_bars(batch, state)
        touched = batch.groupBy(*SERIES).agg(F.min("open_time").alias("_since"))
        if not K.table_exists(spark, out):
            new = whole(touched.select(*SERIES))
        else:
            # a new series never passes the tail check (its first bar is _since)
            tail_alerts, served = alerts_since(spark, state, touched)
            rest = touched.join(served, list(SERIES), "left_anti").select(*SERIES)
            new = tail_alerts.unionByName(whole(rest))
            # old alerts that may have changed: every alert of a recomputed
            # series, from _since on for a series served by its tail
            old = replaceable_rows(spark, out, served, rest, "signal")
            gone = old.join(new, [*SERIES, "open_time"], "left_anti").select(
                *SERIES, "open_time", F.lit(None).cast("double").alias("close"), F.lit(None).cast("string").alias("signal")
            )
            new = new.unionByName(gone)
        rows = new.withColumn("_epoch", F.lit(epoch).cast("bigint"))
        K.upsert(rows, out, B.BAR_ID, ("_epoch",), _state_part())

    run_micro_batches(read_stream(spark, tables_dir, "bars", max_files_per_trigger), process, f"{out_dir}/_checkpoint")
    return K.read_current(spark, out, live="signal").drop("_epoch")


def run_quarantine_stream(spark, tables_dir, out_dir, max_files_per_trigger=None) -> DataFrame:
    """Quarantine unusable bars as they stream in; a later passing version releases a bar.

    A bar's status depends only on its latest delivery and the static market
    list, so each delivery's status is upserted with the delivery order and
    the latest one wins; passing bars are stored as tombstones.
    """
    out = f"{out_dir}/quarantine"
    markets = read_table(spark, tables_dir, "markets")

    def process(batch: DataFrame, epoch: int) -> None:
        latest = K.latest_by_key(batch.select(*B.BAR_COLUMNS), B.BAR_ID, DELIVERY_ORDER)
        flagged = B.quarantine_bad_bars(latest, markets).select(*B.BAR_ID, "reason")
        status = latest.select("bar_id", *B.BAR_ID, "ingested_at").join(flagged, list(B.BAR_ID), "left")
        K.upsert(status, out, B.BAR_ID, DELIVERY_ORDER, K.month_part(F.col("open_time")))

    run_micro_batches(read_stream(spark, tables_dir, "bars", max_files_per_trigger), process, f"{out_dir}/_checkpoint")
    return K.read_current(spark, out, live="reason").select("bar_id", *B.BAR_ID, "reason")


def stream_latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_latest_features_stream(spark, tables_dir, new_work_dir(spark, "features-stream"))


def stream_equity_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_equity_stream(spark, tables_dir, new_work_dir(spark, "equity-stream"))


def stream_crossover_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_alert_stream(spark, tables_dir, new_work_dir(spark, "alert-stream"))


def stream_bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_quarantine_stream(spark, tables_dir, new_work_dir(spark, "quarantine-stream"))
