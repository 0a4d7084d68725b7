"""Exponential averages of long series, and accounts sized by how much prices swing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import series as S
from candlewick.operators.bars import BAR_KEYS, indexed_series
from candlewick.session import chunk_rows, materialize

#: The short average must lead the long one by this share, so that rounding decides nothing.
LEAD = 1e-9


def exponential_averages(
    df: DataFrame, averages: Mapping[str, tuple[str, int]], keys: Sequence[str] = BAR_KEYS, order: str = "idx"
) -> DataFrame:
    """Add one column for each entry ``name: (input column, n)`` of ``averages``.

    An n-row average starts as the series' first input; each later input ``x``
    moves it by ``2 / (n + 1) * (x - average)``.  ``df`` holds chunked rows
    without neighbour copies and without missing inputs.  Each chunk is averaged
    as if 0 came before it.  What came before in truth fades by a fixed factor a
    row, so it is added afterwards from a summary with one row per chunk.
    """
    keys = list(keys)
    keep = {name: 1 - 2 / (n + 1) for name, (_, n) in averages.items()}
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    added = "".join(f", `{name}` double" for name in averages)

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        for name, (x, n) in averages.items():
            from_zero = pd.concat([pd.Series([0.0]), rows[x]]).ewm(span=n, adjust=False).mean()
            rows[name] = from_zero.to_numpy()[1:]
        return rows

    def carry(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values(S.CHUNK)
        for name in averages:
            entering, before = chunks[f"_first_{name}"].iloc[0], []
            for last, n_rows in zip(chunks[f"_last_{name}"], chunks["_rows"], strict=True):
                before.append(entering)
                entering = last + keep[name] ** n_rows * entering
            chunks[f"_before_{name}"] = before
        return chunks[[*keys, S.CHUNK, "_start", *(f"_before_{name}" for name in averages)]]

    scanned = materialize(df.groupBy(*keys, S.CHUNK).applyInPandas(scan, schema + added))
    chunks = scanned.groupBy(*keys, S.CHUNK).agg(
        F.min(order).alias("_start"), F.count(F.lit(1)).alias("_rows"),
        *(F.min_by(x, order).alias(f"_first_{name}") for name, (x, _) in averages.items()),
        *(F.max_by(name, order).alias(f"_last_{name}") for name in averages),
    )
    kept = chunks.select(*keys, S.CHUNK, "_start").schema
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    before = chunks.groupBy(*keys).applyInPandas(carry, kept + "".join(f", `_before_{name}` double" for name in averages))
    n_faded = F.col(order) - F.col("_start") + 1
    full = {name: F.col(name) + F.pow(F.lit(keep[name]), n_faded) * F.col(f"_before_{name}") for name in averages}
    return scanned.join(before, [*keys, S.CHUNK]).withColumns(full).select(*df.columns, *averages)


def swing_sized_accounts(series: DataFrame, cash: float = 1000.0, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Hold each series while its 5-row average leads the 20-row one, with less money the more the price swings.

    ``series`` holds ``keys``, open_time and a close above 0.  The swing is the
    root of the 20-row average of squared returns, the usual swing that of the
    500-row one.  The invested share of the account is the usual swing over the
    present one, at most 1.  ``hold_value`` is the worth of ``cash`` put into
    the series at its first row.
    """
    keys = list(keys)
    rows = S.with_neighbours(indexed_series(series, keys), "idx", chunk_rows(series.sparkSession), behind=1, ahead=1)
    w = S.chunk_window(keys, "idx")
    change = F.col("close") / F.lag("close").over(w) - 1
    rows = rows.withColumn("change", change).withColumn("next_change", F.lead("change").over(w))
    # The first row has no return, so averages of squared returns start with the second one's.
    squared = F.pow(F.coalesce("change", "next_change", F.lit(0.0)), F.lit(2))
    rows = S.own_rows(rows).withColumn("squared", squared)
    averages = {
        "short_average": ("close", 5), "long_average": ("close", 20), "swing": ("squared", 20), "usual_swing": ("squared", 500),
    }
    rows = exponential_averages(rows, averages, keys)
    rows = rows.withColumns({c: F.when(F.col("idx") > 0, F.sqrt(c)) for c in ("swing", "usual_swing")})
    share = F.when(F.col("swing") == 0, 1.0).otherwise(F.least(F.col("usual_swing") / F.col("swing"), F.lit(1.0)))
    leads = F.col("short_average") > F.col("long_average") * (1 + LEAD)
    rows = rows.withColumn("exposure", F.when(leads, share).otherwise(0.0))
    rows = rows.withColumn("_growth", 1 + F.col("exposure") * F.coalesce("next_change", F.lit(0.0)))
    rows = S.product_before(rows, keys, "idx", "_growth", "_grown")
    first = rows.filter("idx = 0").select(*keys, F.col("close").alias("_first_close"))
    return rows.join(first, keys).select(
        *keys, "open_time", "close", "short_average", "long_average", "swing", "usual_swing", "exposure",
        (F.lit(cash) * F.col("_grown")).alias("portfolio_value"),
        (F.lit(cash) * F.col("close") / F.col("_first_close")).alias("hold_value"),
    )
