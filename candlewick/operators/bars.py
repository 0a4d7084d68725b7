"""Vendor bar table: current versions, restatements, gaps, quarantine and simple views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import finite_or_null, is_finite
from candlewick.functions.timefmt import floor_time, interval_seconds, ntz_micros
from candlewick.operators import series as S
from candlewick.session import chunk_rows

BAR_KEYS = ("symbol", "interval")
BAR_ID = ("symbol", "interval", "open_time")

BAR_COLUMNS = (
    "bar_id", "symbol", "interval", "open_time", "open", "high", "low", "close", "volume",
    "close_time", "quote_volume", "num_trades", "taker_buy_base_volume",
    "taker_buy_quote_volume", "ingested_at",
)


def clean_bars(bars: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """One row per (symbol, interval, open_time): the latest delivered version.

    The winner has the latest ``ingested_at``, ties to the larger ``bar_id``,
    so exact re-deliveries count once and corrections replace older values.
    ``max_by`` is combined map-side, so a key delivered many times ships one
    candidate per task into the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col("ingested_at"), F.col("bar_id"))
    return (
        bars.groupBy(*BAR_ID)
        .agg(F.max_by(payload, order).alias("_bar"))
        .select(*[F.col(f"_bar.{c}").alias(c) for c in columns])
    )


def price_series(clean: DataFrame) -> DataFrame:
    """(symbol, interval, open_time, close) with NaN and infinite closes as NULL."""
    return clean.select(*BAR_ID, finite_or_null(F.col("close")).alias("close"))


def current_closes(bars: DataFrame) -> DataFrame:
    """The price series of the current bars, reading only the columns it needs.

    Same winner as ``clean_bars`` (latest ``ingested_at``, then larger
    ``bar_id``), but the aggregate carries only the close, so the scan reads
    six columns instead of all fifteen.
    """
    order = F.struct(F.col("ingested_at"), F.col("bar_id"))
    cur = bars.groupBy(*BAR_ID).agg(F.max_by(F.col("close"), order).alias("close"))
    return price_series(cur)


def conflicting_bars(bars: DataFrame) -> DataFrame:
    """Keys delivered with at least two distinct finite closes (vendor restatements)."""
    fin = F.when(is_finite(F.col("close")), F.col("close"))
    return (
        bars.groupBy(*BAR_ID)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(fin).alias("n_closes"),
            F.min(fin).alias("min_close"),
            F.max(fin).alias("max_close"),
        )
        .filter(F.col("n_closes") >= 2)
    )


def series_row_counts(clean: DataFrame) -> DataFrame:
    """Current bars per series with the first and last open time."""
    return clean.groupBy(*BAR_KEYS).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
    )


def last_n_bars(clean: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest bars of every series with their rank from the end (1 = latest).

    ``row_number() <= n`` plans as a group limit that trims each task's
    rows before the shuffle, so a long series ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*BAR_KEYS).orderBy(F.col("open_time").desc())
    return (
        clean.select(*BAR_ID, "close")
        .withColumn("rank_from_last", F.row_number().over(w))
        .filter(F.col("rank_from_last") <= n)
        .withColumn("rank_from_last", F.col("rank_from_last").cast("int"))
    )


def drop_incomplete(clean: DataFrame) -> DataFrame:
    """Current bars without a NULL or NaN in any column (infinity is kept)."""
    return clean.dropna(how="any")


def quarantine_bad_bars(clean: DataFrame, markets: DataFrame) -> DataFrame:
    """Current bars that price jobs cannot use, with the first failing reason.

    Reasons in order: ``unknown_symbol`` (no market has exactly that symbol),
    ``missing_close`` (NULL, NaN or infinite), ``nonpositive_close``.
    """
    known = markets.select(F.col("symbol").alias("_msym")).distinct()
    c = F.col("close")
    reason = (
        F.when(F.col("_msym").isNull(), "unknown_symbol")
        .when(~is_finite(c), "missing_close")
        .when(c <= 0, "nonpositive_close")
    )
    return (
        clean.join(known, clean["symbol"] == known["_msym"], "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("bar_id", *BAR_ID, "reason")
    )


def indexed_series(series: DataFrame, keys=BAR_KEYS, time: str = "open_time", bucket=None) -> DataFrame:
    """Add ``idx``, the 0-based position of each bar in its series (see ``series``)."""
    if bucket is None:
        bucket = S.interval_bucket(F.col(time), F.col("interval"))
    return S.add_row_index(series, keys, [time], bucket, out="idx")


def bar_gaps(clean: DataFrame) -> DataFrame:
    """Holes in 1s and 1h series: consecutive bars further apart than one interval."""
    spark = clean.sparkSession
    step = interval_seconds(F.col("interval"))
    s = clean.filter(F.col("interval").isin("1s", "1h")).select(*BAR_ID)
    s = indexed_series(s)
    s = S.with_neighbours(s, "idx", chunk_rows(spark), behind=1)
    w = S.chunk_window(BAR_KEYS, "idx")
    s = S.own_rows(s.withColumn("gap_after", F.lag("open_time").over(w)))
    diff = ntz_micros(F.col("open_time")) - ntz_micros(F.col("gap_after"))
    step_us = step * F.lit(1_000_000)
    return (
        s.filter(F.col("gap_after").isNotNull() & (diff > step_us))
        .select(
            "symbol", "interval", "gap_after",
            F.col("open_time").alias("gap_before"),
            (F.floor(diff / step_us) - 1).cast("bigint").alias("missing_bars"),
        )
    )


def resample(clean: DataFrame) -> DataFrame:
    """Hourly candles of 1s series, and daily candles of 1s and 1h series.

    Missing prices (also those of 0 or below) and missing volumes are skipped
    column by column; periods without bars are absent.  All bars are first rolled
    up to hours, so only hourly rows are copied for both targets.
    """

    def rolled(time: str, n_bars: Column) -> list[Column]:
        at = F.col(time)
        return [
            F.min_by("open", F.when(F.col("open").isNotNull(), at)).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), at)).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("quote_volume").alias("quote_volume"),
            F.sum("num_trades").alias("num_trades"),
            n_bars.alias("n_bars"),
        ]

    prices = {c: F.when(is_finite(F.col(c)) & (F.col(c) > 0), F.col(c)) for c in ("open", "high", "low", "close")}
    volumes = {c: finite_or_null(F.col(c)) for c in ("volume", "quote_volume")}
    bars = clean.filter(F.col("interval").isin("1s", "1h")).withColumns(prices | volumes)
    hours = bars.groupBy(*BAR_KEYS, floor_time(F.col("open_time"), 3600).alias("hour")).agg(
        *rolled("open_time", F.count(F.lit(1)))
    )
    targets = F.when(F.col("interval") == "1s", F.array(F.lit("1h"), F.lit("1d"))).otherwise(F.array(F.lit("1d")))
    rows = hours.withColumn("target", F.explode(targets))
    start = floor_time(F.col("hour"), interval_seconds(F.col("target")))
    return rows.groupBy(*BAR_KEYS, "target", start.alias("period_start")).agg(*rolled("hour", F.sum("n_bars")))


def repair(vendor: DataFrame, service: DataFrame) -> DataFrame:
    """Hourly bars of the vendor, with closed candles of the candle service where the vendor has no usable close.

    ``source`` tells where a row comes from: ``vendor``, ``service``, or ``none``
    for a vendor bar that nothing can repair, whose close is then NULL.
    """
    columns = ("open", "high", "low", "close", "volume", "num_trades")
    key = ["symbol", "open_time"]
    own, other = (
        df.filter(F.col("interval") == "1h").select(*key, F.struct(*columns).alias(name))
        for df, name in (
            (vendor, "_vendor"),
            (service.filter((F.col("close") > 0) & (F.col("close_time") < F.col("requested_at"))), "_service"),
        )
    )
    close = F.col("_vendor.close")
    source = F.when(is_finite(close) & (close > 0), "vendor").when(F.col("_service").isNotNull(), "service").otherwise("none")
    rows = own.join(other, key, "full").withColumn("source", source)
    found = {c: F.when(F.col("source") == "service", F.col(f"_service.{c}")).otherwise(F.col(f"_vendor.{c}")) for c in columns}
    found["close"] = F.when(F.col("source") != "none", found["close"])
    found["num_trades"] = found["num_trades"].cast("bigint")
    return rows.select(*key, *(c.alias(name) for name, c in found.items()), "source")
