"""Loss limits from past returns, and the requests that would fetch missing hours."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timefmt import ntz_micros
from candlewick.operators.series import time_bucket

#: Hours of returns that one task group ranks, besides the past of the first one.
HOURS_PER_GROUP = 4096


def loss_limits(
    returns: DataFrame, share: float = 0.05, hours: int = 720, least: int = 100, per_group: int = HOURS_PER_GROUP
) -> DataFrame:
    """For each hourly return, the loss that the worst ``share`` of the ``hours`` before it reached.

    ``returns`` holds symbol, open_time and returns, at most one row per time.
    ``loss_limit`` is one of the past returns, of which there are ``n_past``;
    ``broken`` tells whether the row's own return is below it.  Rows with fewer
    than ``least`` past returns are left out.  Symbols are split by time, and
    each part also gets the past of its first rows.
    """

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("open_time")
        past = rows.set_index("open_time")["returns"].rolling(f"{hours}h", closed="left")
        limit = past.quantile(share, interpolation="lower").to_numpy()
        rows = rows.assign(n_past=past.count().fillna(0).astype("int64").to_numpy(), loss_limit=limit)
        return rows[(rows["_part"] == rows["_own"]) & (rows["n_past"] >= least)].drop(columns=["_part", "_own"])

    own = time_bucket(F.col("open_time"), 3600, per_group)
    last = time_bucket(F.timestamp_add("HOUR", F.lit(hours), "open_time"), 3600, per_group)
    parts = returns.select("symbol", "open_time", "returns", own.alias("_own"), F.explode(F.sequence(own, last)).alias("_part"))
    limits = parts.groupBy("symbol", "_part").applyInPandas(
        rank, "symbol string, open_time timestamp_ntz, returns double, n_past bigint, loss_limit double"
    )
    return limits.withColumn("broken", F.col("returns") < F.col("loss_limit"))


def fewest_requests(gaps: DataFrame, hours: int = 100) -> DataFrame:
    """The fewest requests of ``hours`` consecutive hours that fetch all missing hours of each symbol.

    ``gaps`` holds symbol, gap_after and gap_before: the bars around each hole,
    at full hours.  A request starts at the earliest hour that no earlier one
    fetches.  One task walks over the holes of a symbol, of which there are
    fewer than hours in its history.
    """
    hour = 3_600_000_000

    def cover(holes: pd.DataFrame) -> pd.DataFrame:
        requests, end = [], None
        for first, after in holes.sort_values("first")[["first", "after"]].itertuples(index=False):
            while first < after:
                if end is None or first >= end:
                    requests.append([first, first, 0])
                    end = first + hours
                upto = min(after, end)
                requests[-1][1:] = upto - 1, requests[-1][2] + upto - first
                first = upto
        found = pd.DataFrame(requests, columns=["start", "last", "n_missing"], dtype="int64")
        return found.assign(symbol=holes["symbol"].iloc[0])

    def time(hours_since_epoch: str):
        return F.timestamp_add("HOUR", F.col(hours_since_epoch), F.lit("1970-01-01").cast("timestamp_ntz"))

    first = (ntz_micros(F.col("gap_after")) / hour).cast("bigint") + 1
    after = (ntz_micros(F.col("gap_before")) / hour).cast("bigint")
    holes = gaps.select("symbol", first.alias("first"), after.alias("after"))
    requests = holes.groupBy("symbol").applyInPandas(cover, "symbol string, start bigint, last bigint, n_missing bigint")
    return requests.select("symbol", time("start").alias("start_time"), time("last").alias("last_missing"), "n_missing")
