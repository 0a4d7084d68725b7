"""Numeric column helpers: missing-value normalisation and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True when ``c`` is a real number: not NULL, NaN or +/-infinity."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c: Column) -> Column:
    """``c`` with NaN and infinities replaced by NULL.

    Spark orders NaN above every number, so a NaN left in a price column would
    turn comparisons such as ``close > x`` true.  Prices are normalised with
    this before any window or comparison.
    """
    return F.when(is_finite(c), c)


def is_missing(c: Column) -> Column:
    """NULL or NaN (infinity counts as present), the pandas ``dropna`` rule."""
    return c.isNull() | F.isnan(c)


def simple_return(close: Column, prev_close: Column) -> Column:
    """``close / prev_close - 1`` with the pandas ``pct_change`` edge cases.

    NULL when either close is NULL; a non-zero close after a zero gives signed
    infinity; zero after zero gives NULL.  ANSI mode would raise on ``x / 0``,
    so the zero case is handled before dividing.
    """
    return (
        F.when(close.isNull() | prev_close.isNull(), F.lit(None).cast("double"))
        .when(
            prev_close == 0,
            F.when(close > 0, F.lit(INF)).when(close < 0, F.lit(-INF)),
        )
        .otherwise(close / prev_close - F.lit(1.0))
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when ``den`` is 0 (accuracy convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def sign_direction(r: Column) -> Column:
    """'buy' for a rise, 'sell' for a fall, 'hold' for a flat move, NULL if unknown."""
    return F.when(r > 0, "buy").when(r < 0, "sell").when(r == 0, "hold")
