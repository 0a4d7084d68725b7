"""Time conversions.  All outputs are UTC wall-clock ``timestamp_ntz``.

The conversions never depend on the session time zone: text without an
offset is read as UTC, and instants are turned into wall-clock values by
adding epoch offsets to the NTZ epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch_ntz() -> Column:
    """The Unix epoch as a ``timestamp_ntz`` literal."""
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")


# Epoch milliseconds that a timestamp can hold: years 1 to 9999.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def epoch_millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds (bigint) to a UTC ``timestamp_ntz``; NULL for times outside years 1 to 9999."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_add("MILLISECOND", ms, epoch_ntz()))


# Offset at the end of a time: Z, or a sign and hours, with or without minutes.
_OFFSET = r"(?:[Zz]|(?<=:[0-9. ]{2,13})[+-]\d{2}(?::?\d{2})?)$"
_LOCAL_TIME = r"^\d{4}-\d{1,2}-\d{1,2}([Tt ][0-9:.]*)?$"


def iso_text_to_utc_ntz(text: Column) -> Column:
    """ISO-8601 text to UTC wall-clock time.

    ``Z`` means UTC, an ``+hh:mm`` / ``+hhmm`` / ``+hh`` offset is applied, and text
    without any offset is taken as UTC.  Seconds, minutes and the whole time of day may
    be missing.  Unreadable text gives NULL.
    """
    t = F.trim(text)
    offset = F.regexp_extract(t, _OFFSET, 0)
    local = F.rtrim(F.substring(t, F.lit(1), F.length(t) - F.length(offset)))
    digits = F.rpad(F.regexp_replace(offset, "[^0-9]", ""), 4, "0").cast("int")
    minutes = F.floor(digits / 100) * 60 + digits % 100
    east = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    time = F.when(local.rlike(_LOCAL_TIME), local).try_cast("timestamp_ntz")
    return F.when(F.abs(east) <= 18 * 60, F.timestamp_add("MINUTE", -east, time))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` (as bigint)."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def floor_time(ts: Column, seconds: Column | int) -> Column:
    """Start of the period of ``seconds`` since the epoch that holds a ``timestamp_ntz``."""
    span = (F.lit(seconds) if isinstance(seconds, int) else seconds).cast("bigint") * F.lit(1_000_000)
    micros = ntz_micros(ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, span), epoch_ntz())


def interval_seconds(interval: Column) -> Column:
    """Length in seconds of a bar interval such as ``1s``, ``15m``, ``1h``, ``4h``, ``1d``, ``1w``.

    NULL for text that is not a count followed by one of s, m, h, d, w.
    """
    m = F.regexp_extract(interval, r"^(\d+)([smhdw])$", 1)
    unit = F.regexp_extract(interval, r"^(\d+)([smhdw])$", 2)
    n = F.when(m != "", m.cast("bigint"))
    per = (
        F.when(unit == "s", 1)
        .when(unit == "m", 60)
        .when(unit == "h", 3600)
        .when(unit == "d", 86400)
        .when(unit == "w", 604800)
    )
    return n * per
