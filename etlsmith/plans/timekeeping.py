"""Jobs over typed measurement rows that exercise the timestamp rules."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.functions import times
from etlsmith.session import read_table


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


def clock_stamp(spark: SparkSession, tables_dir: str, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one load time and its date.

    The time is fixed once on the driver (``as_of``, or the job's start as a
    wall time in the session zone), so every task and row carries the same
    value even when the run crosses midnight.
    """
    if as_of is None:
        zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
        as_of = dt.datetime.now(zone).replace(tzinfo=None)
    stamp = F.lit(str(as_of)).cast("timestamp_ntz")
    return _measurements(spark, tables_dir).select(
        "sample_id", stamp.alias("stamped_at"), F.to_date(stamp).alias("stamped_on")
    )


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text, calendar parts and date of each wall-clock timing."""
    df = _measurements(spark, tables_dir)
    t = F.col("timing")
    return df.select(
        "sample_id",
        times.normalize_seconds(t).alias("timing_display"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.second(t).alias("second"),
        F.to_date(t).alias("timing_date"),
    )


DATE_PARTS_SQL = """
SELECT sample_id, strftime(timing, '%Y-%m-%d %H:%M:%S') AS timing_display,
       CAST(year(timing) AS INTEGER) AS year, CAST(month(timing) AS INTEGER) AS month,
       CAST(day(timing) AS INTEGER) AS day, CAST(second(timing) AS INTEGER) AS second,
       CAST(timing AS DATE) AS timing_date
FROM measurements
"""


def date_arithmetic(
    spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01", days_back: int = 6
) -> DataFrame:
    """Dates moved back ``days_back`` days, and signed days from each date to ``as_of``."""
    df = _measurements(spark, tables_dir)
    return df.select(
        "sample_id",
        F.date_sub("dated", days_back).alias("week_before"),
        F.datediff(F.lit(as_of).cast("date"), "dated").alias("days_to_as_of"),
    )


DATE_ARITHMETIC_SQL = """
SELECT sample_id, dated - 6 AS week_before, CAST(DATE '2024-01-01' - dated AS INTEGER) AS days_to_as_of
FROM measurements
"""


def epoch_roundtrip(spark: SparkSession, tables_dir: str, zone: str | None = "UTC") -> DataFrame:
    """Timings read as wall times in ``zone`` to epoch seconds, and back to wall-time text.

    ``zone=None`` uses the session time zone.  Away from daylight-saving
    gaps and repeats, the text equals the timing in any zone.
    """
    df = _measurements(spark, tables_dir)
    seconds = times.epoch_seconds("timing", zone)
    return df.select(
        "sample_id", seconds.alias("epoch_seconds"), times.epoch_to_text(seconds, zone).alias("back_text")
    )


# With the default zone, UTC.
EPOCH_ROUNDTRIP_SQL = """
SELECT sample_id, CAST(floor(epoch(timing)) AS BIGINT) AS epoch_seconds,
       strftime(make_timestamp(CAST(floor(epoch(timing)) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS back_text
FROM measurements
"""


def wall_time_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall times recorded in NZ, IST or PST as UTC wall times."""
    df = _measurements(spark, tables_dir)
    return df.select("sample_id", "text_zone", times.wall_time_to_utc("timing", "text_zone").alias("timing_utc"))


WALL_TIME_TO_UTC_SQL = """
SELECT sample_id, text_zone,
       timezone('UTC', timezone(CASE text_zone WHEN 'NZ' THEN 'Pacific/Auckland' WHEN 'IST' THEN 'Asia/Kolkata'
                                  WHEN 'PST' THEN 'America/Los_Angeles' END, timing)) AS timing_utc
FROM measurements
"""


def parse_timing_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted timing text parsed and truncated to whole seconds."""
    df = _measurements(spark, tables_dir)
    return df.select(
        "sample_id", "timing_text", times.parse_dotted_timing("timing_text", keep_fraction=False).alias("parsed_seconds")
    )


_DOTTED = r"^(\d{4}-\d{2}-\d{2}) (\d{2})\.(\d{2})\.(\d{2})\.(\d{3}|\d{6})$"

PARSE_TIMING_SECONDS_SQL = (
    "SELECT sample_id, timing_text, CASE WHEN regexp_matches(timing_text, '" + _DOTTED + "') THEN "
    "TRY_CAST(regexp_replace(timing_text, '" + _DOTTED + "', '\\1 \\2:\\3:\\4') AS TIMESTAMP) END AS parsed_seconds "
    "FROM measurements"
)


def parse_timing_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted timing text parsed with its milliseconds or microseconds."""
    df = _measurements(spark, tables_dir)
    return df.select(
        "sample_id", "timing_text", times.parse_dotted_timing("timing_text", keep_fraction=True).alias("parsed")
    )


PARSE_TIMING_FRACTION_SQL = (
    "SELECT sample_id, timing_text, CASE WHEN regexp_matches(timing_text, '" + _DOTTED + "') THEN "
    "TRY_CAST(regexp_replace(timing_text, '" + _DOTTED + "', '\\1 \\2:\\3:\\4.\\5') AS TIMESTAMP) END AS parsed "
    "FROM measurements"
)
