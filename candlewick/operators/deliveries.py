"""Moving averages as they were known at a time, when bars arrive late or are corrected."""

from __future__ import annotations

from bisect import insort
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import finite_or_null
from candlewick.functions.timefmt import ntz_micros
from candlewick.session import materialize

HOUR = 3_600_000_000
#: Hours of decisions that are replayed together, and hours of bars before them that are looked at first.
SPAN_HOURS = 4096
LOOK_BACK_HOURS = 240


def hourly_deliveries(bars: DataFrame) -> DataFrame:
    """symbol, open_time, ingested_at and close of every delivery of an hourly bar; repeats count once.

    Of deliveries of a bar that arrive at the same time, the largest ``bar_id`` counts.
    """
    hourly = bars.filter((F.col("interval") == "1h") & F.col("ingested_at").isNotNull())
    close = F.max_by(finite_or_null(F.col("close")), F.struct("bar_id")).alias("close")
    return hourly.groupBy("symbol", "open_time", "ingested_at").agg(close)


def latest_prepared(closes: list[float], window: int, n: int) -> list[float]:
    """Closes of the latest ``n`` prepared rows of a series, latest first; a missing close is NaN."""
    found = []
    for i in range(len(closes) - 1, window - 2, -1):
        if all(c == c for c in closes[i - window + 1 : i + 1]) and (closes[i] or closes[i - 1]):
            found.append(closes[i])
            if len(found) == n:
                break
    return found


def known_averages(
    decisions: DataFrame,
    deliveries: DataFrame,
    short: int = 5,
    long: int = 20,
    window: int = 5,
    span_hours: int = SPAN_HOURS,
    look_back_hours: int = LOOK_BACK_HOURS,
) -> DataFrame:
    """Add ``short_ma`` and ``long_ma`` of the latest prepared row that was known at ``decided_at``.

    ``decisions`` holds symbol, decided_at and any other columns.  Each delivery
    (see ``hourly_deliveries``) counts from its arrival until a newer one of the
    same bar arrives.  An average is NULL while fewer prepared rows are known
    than it covers.

    Decisions are replayed in spans of time, each with the bars from some time
    before it on.  Decisions for which too few prepared rows lie there, because
    bars are missing, are replayed again with more of the past, at last with all.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    deliveries = materialize(deliveries)
    n_rows = max(short, long)

    def span(micros: Column) -> Column:
        return F.floor(micros / F.lit(span_hours * HOUR)).cast("bigint")

    def replay(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        asked, known = asked.sort_values("_at"), known.sort_values("_arrived")
        arrivals = list(zip(known["_arrived"], known["_opened"], known["_close"], strict=True))
        times, closes, averages, n = [], {}, [], 0
        for at in asked["_at"]:
            while n < len(arrivals) and arrivals[n][0] <= at:
                _, opened, close = arrivals[n]
                if opened not in closes:
                    insort(times, opened)
                closes[opened] = close
                n += 1
            rows, seen = [], 0
            while len(rows) < n_rows and seen < len(times):
                seen = min(max(2 * seen, n_rows + window), len(times))
                rows = latest_prepared([closes[t] for t in times[-seen:]], window, n_rows)
            averages.append([sum(rows[:k]) / k if len(rows) >= k else None for k in (short, long)] + [len(rows)])
        return asked.assign(**pd.DataFrame(averages, columns=["short_ma", "long_ma", "_found"], index=asked.index))

    first = deliveries.groupBy("symbol").agg(F.min(ntz_micros(F.col("open_time"))).alias("_first"))
    left = decisions.join(first, "symbol", "left").withColumn("_at", ntz_micros(F.col("decided_at")))
    left = left.withColumn("_span", span(F.col("_at")))
    columns = left.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema)
    done = []
    while True:
        past = F.lit(look_back_hours * HOUR)
        opened, arrived = ntz_micros(F.col("open_time")), ntz_micros(F.col("ingested_at"))
        # A bar matters to the spans from its arrival until the look-back no longer reaches it.
        known = deliveries.select(
            "symbol", opened.alias("_opened"), arrived.alias("_arrived"), F.col("close").alias("_close"),
            span(arrived).alias("_from"), span(opened + past).alias("_to"),
        ).filter("_from <= _to")
        known = known.withColumn("_span", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
        pairs = left.groupBy("symbol", "_span").cogroup(known.groupBy("symbol", "_span"))
        replayed = materialize(
            pairs.applyInPandas(replay, f"{schema}, short_ma double, long_ma double, _found int")
        )
        reaches_start = F.coalesce(span(F.col("_first") + past) >= F.col("_span"), F.lit(True))
        settled = (F.col("_found") >= n_rows) | reaches_start
        done.append(replayed.filter(settled))
        left = replayed.filter(~settled).select(columns)
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done).drop("_first", "_at", "_span", "_found")
        look_back_hours *= 16
