"""Strict readers for values that services send as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.numeric import finite_or_null

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Put behind a payload to see that its JSON value ends where the payload does.
_END = "end of payload"


def parse_whole_json(text: Column) -> Column:
    """The JSON value that makes up all of ``text``, as a VARIANT; else NULL.

    Spark's parser stops after the first value and ignores what follows, so
    the payload is read as the first of two array elements.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    both = F.try_variant_get(wrapped, "$", "array<variant>")
    ended = F.try_variant_get(wrapped, "$[1]", "string") == _END
    return F.when((F.size(both) == 2) & ended, F.get(both, 0))


def decimal_or_null(text: Column) -> Column:
    """A decimal number written as text; NULL for anything else, such as ``12d`` or ``NaN``."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))
