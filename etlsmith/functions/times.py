"""Timestamp rules.

Input timestamps are wall-clock values without a zone (``timestamp_ntz``), so
every rule here is written to give the same answer in any session time zone,
except the epoch conversions, which are defined by the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short zone names that appear in the data, mapped to full IANA zone ids so the
# daylight-saving history is applied.
ZONE_IDS = {"NZ": "Pacific/Auckland", "IST": "Asia/Kolkata", "PST": "America/Los_Angeles"}

DISPLAY_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def years_until(expire: Column | str, as_of: str | dt.date = "2024-01-01") -> Column:
    """Calendar days from ``as_of`` to the date of ``expire`` over 365, rounded half up to 2 places.

    Negative once expired; time of day is ignored; NULL stays NULL.
    """
    days = F.datediff(F.to_date(_col(expire)), _date_lit(as_of))
    return F.round(days.cast("double") / F.lit(365.0), 2)


def expiry_priority(years_left: Column | str, threshold: float = 3) -> Column:
    """``'CRITICAL'`` when fewer than ``threshold`` years remain, else ``'LOW'`` (NULL included)."""
    return F.when(_col(years_left) < threshold, F.lit("CRITICAL")).otherwise(F.lit("LOW"))


def normalize_seconds(c: Column | str) -> Column:
    """A wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss`` text; the fraction is dropped, never rounded.

    The value is rendered without passing through the session time zone (the
    text form of a zone-less timestamp starts with exactly this pattern), so a
    wall time that a daylight-saving change skips is still shown as stored.
    Text input is read as a timestamp first.
    """
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


# 'yyyy-MM-dd HH:mm:ss.SSSSSS', exactly six fraction digits.
TIMESTAMP_MICROS_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\z"
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to six digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# The same, where the time of day may also be missing (read as midnight).
TIMESTAMP_OR_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
# Dotted timing text 'yyyy-MM-dd HH.mm.ss.F' with F exactly 3 or 6 digits.
DOTTED_TIMING_TEXT = r"^(\d{4}-\d{2}-\d{2}) (\d{2})\.(\d{2})\.(\d{2})\.(\d{3}|\d{6})\z"


def parse_timestamp_text(c: Column | str, allow_date_only: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` text to a wall-clock timestamp.

    Text of any other form, or naming a date or time that does not exist,
    gives NULL instead of an error.
    """
    c = _col(c)
    pattern = TIMESTAMP_OR_DATE_TEXT if allow_date_only else TIMESTAMP_TEXT
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_date_text(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_dotted_timing(c: Column | str, keep_fraction: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH.mm.ss.F`` text, F being exactly 3 or 6 fraction digits.

    Three digits are milliseconds and six are microseconds.  With
    ``keep_fraction=False`` the result is truncated to whole seconds.  Any
    other form, or an impossible date or time, gives NULL.
    """
    c = _col(c)
    if keep_fraction:
        text = F.regexp_replace(c, DOTTED_TIMING_TEXT, "$1 $2:$3:$4.$5")
    else:
        text = F.regexp_replace(c, DOTTED_TIMING_TEXT, "$1 $2:$3:$4")
    return F.when(c.rlike(DOTTED_TIMING_TEXT), text.try_cast("timestamp_ntz"))


def zone_id(name: Column | str) -> Column:
    """Full zone id for a short zone name.

    Region ids such as ``Europe/Paris`` and ``UTC`` pass through; any other
    unknown name gives NULL, so one bad value cannot fail a job.
    """
    name = _col(name)
    expr = None
    for short, full in ZONE_IDS.items():
        expr = F.when(name == short, F.lit(full)) if expr is None else expr.when(name == short, F.lit(full))
    return expr.when(name.rlike(r"^([A-Za-z_]+(/[A-Za-z0-9_+-]+)+|UTC)\z"), name)


def wall_time_to_utc(ts: Column | str, zone: Column | str) -> Column:
    """Read ``ts`` as a wall time in ``zone`` and give the same instant as a UTC wall time.

    A wall time inside a spring-forward gap moves forward by the gap; one
    repeated in autumn takes the earlier instant.
    """
    return F.convert_timezone(zone_id(zone), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(ts: Column | str, zone: str | None = None) -> Column:
    """Whole seconds since 1970-01-01 UTC of ``ts`` read as a wall time in ``zone``.

    With ``zone=None`` the session time zone is used (``unix_timestamp``);
    with a named zone the result does not depend on the session.
    """
    ts = _col(ts)
    if zone is None:
        return F.unix_timestamp(ts.cast("timestamp"))
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), utc)


def epoch_to_text(seconds: Column | str, zone: str | None = None) -> Column:
    """Epoch seconds shown as ``yyyy-MM-dd HH:mm:ss`` wall-time text in ``zone`` (the session's if None)."""
    seconds = _col(seconds)
    if zone is None:
        return F.from_unixtime(seconds, DISPLAY_PATTERN)
    utc = F.timestamp_add("SECOND", seconds, F.lit(EPOCH).cast("timestamp_ntz"))
    return normalize_seconds(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))
