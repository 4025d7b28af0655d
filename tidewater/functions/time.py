"""Event time, processing time and clock labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.util import as_col, floor_div

# Largest epoch values whose timestamps (microseconds in a bigint) can be represented.
MAX_EPOCH_MS = 9_223_372_036_854_775
MAX_EPOCH_S = 9_223_372_036_854

# Epoch seconds of the first and last second of the years 1 to 9999.
YEAR_1, YEAR_9999_END = -62_135_596_800, 253_402_300_799


def _within(c: Column, bound: int) -> Column:
    return (c >= F.lit(-bound)) & (c <= F.lit(bound))


def epoch_ms_to_second_time(ts) -> Column:
    """Epoch milliseconds to a timestamp cut down to whole seconds (times before 1970 round down).

    Values outside the representable range give null instead of failing the job.
    """
    c = as_col(ts)
    return F.when(_within(c, MAX_EPOCH_MS), F.timestamp_seconds(floor_div(c, 1000)))


def epoch_ms_to_event_time(ts) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds (null when unrepresentable)."""
    c = as_col(ts)
    return F.when(_within(c, MAX_EPOCH_MS), F.timestamp_millis(c))


def epoch_text_to_seconds(text) -> Column:
    """Epoch seconds written as text to a bigint.

    Surrounding white space is ignored; anything but an optionally signed base-10 integer that
    fits a bigint (``'1.77e9'``, ``'n/a'``, empty, null) gives null.
    """
    return F.regexp_extract(as_col(text), r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("bigint")


def representable_seconds(seconds) -> Column:
    """Whether epoch seconds can be shown as a timestamp, with a day of headroom for spans added to them."""
    return _within(as_col(seconds), MAX_EPOCH_S - 86_400)


def epoch_text_to_time(text) -> Column:
    """Epoch seconds written as text to a timestamp; null when unrepresentable (see :func:`epoch_text_to_seconds`)."""
    seconds = epoch_text_to_seconds(text)
    return F.when(representable_seconds(seconds), F.timestamp_seconds(seconds))


def processing_time() -> Column:
    """Wall-clock processing time; one value per batch or micro-batch."""
    return F.current_timestamp()


def wall_clock_in_zone(clock, zone: str) -> Column:
    """The wall-clock time of ``clock`` in ``zone``, as a zone-less timestamp.

    It is built from the instant, so the session time zone and its clock changes play no part.
    """
    micros = F.unix_micros(as_col(clock))
    days = floor_div(micros, 86_400_000_000)
    rest = ((micros - days * 86_400_000_000) / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_clock(clock, pattern: str = "yyyy/MM/dd-HH") -> Column:
    """``clock`` shown in the session time zone with a datetime pattern."""
    return F.date_format(as_col(clock), pattern)


def time_bucket_label(clock, zone: str = "Asia/Shanghai", pattern: str = "yyyy-MM-dd_HH") -> Column:
    """Bucket value ``<clock in zone, formatted>``, e.g. ``2021-07-30_00_05`` for 16:05 UTC."""
    return F.date_format(wall_clock_in_zone(clock, zone), pattern)


def time_bucket_dir(clock, zone: str = "Asia/Shanghai", pattern: str = "yyyy-MM-dd_HH") -> Column:
    """Bucket directory name ``dt=<label>``."""
    return F.concat(F.lit("dt="), time_bucket_label(clock, zone, pattern))
