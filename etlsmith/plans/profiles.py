"""Batch jobs over ``fname,lname,age`` profile lines and their keyed version history.

The keyed table is defined by its log of accepted lines: a line with exactly
three comma-separated fields is a version of key ``fname-age``, and versions
are ordered by ``batch_time`` then ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlsmith.operators import keyed
from etlsmith.operators.records import field_count_rejects, parse_delimited
from etlsmith.session import read_table

LINE_META = ("line_id", "batch_time", "channel")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_lines")


def parse_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with exactly three fields, split into ``fname, lname, age`` text."""
    return parse_delimited(_lines(spark, tables_dir), "line", keyed.PROFILE_FIELDS, ",", LINE_META)


_SPLIT = "string_split(line, ',')"

PARSE_PROFILE_LINES_SQL = (
    f"SELECT line_id, batch_time, channel, {_SPLIT}[1] AS fname, {_SPLIT}[2] AS lname, {_SPLIT}[3] AS age "
    f"FROM profile_lines WHERE len({_SPLIT}) = 3"
)


def profile_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without exactly three fields, unchanged, with their field count."""
    return field_count_rejects(_lines(spark, tables_dir), "line", 3, ",", LINE_META)


PROFILE_LINE_REJECTS_SQL = (
    f"SELECT line_id, batch_time, channel, line, CAST(len({_SPLIT}) AS INTEGER) AS fields "
    f"FROM profile_lines WHERE len({_SPLIT}) <> 3"
)

_ACCEPTED_SQL = (
    f"SELECT line_id, batch_time, {_SPLIT}[1] AS fname, {_SPLIT}[2] AS lname, {_SPLIT}[3] AS age, "
    f"{_SPLIT}[1] || '-' || {_SPLIT}[3] AS row_key FROM profile_lines WHERE len({_SPLIT}) = 3"
)


def keyed_history_profiles(spark: SparkSession, tables_dir: str, max_versions: int = 10) -> DataFrame:
    """The newest ``max_versions`` versions of each profile key; version 1 is the newest."""
    versions = keyed.accepted_profiles(_lines(spark, tables_dir))
    history = keyed.version_history(versions, max_versions=max_versions)
    return history.select("row_key", "version", "fname", "lname", "age", "batch_time", "line_id")


KEYED_HISTORY_PROFILES_SQL = (
    "SELECT row_key, CAST(version AS INTEGER) AS version, fname, lname, age, batch_time, line_id FROM ("
    "SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY batch_time DESC, line_id DESC) AS version "
    "FROM (" + _ACCEPTED_SQL + ")) WHERE version <= 10"
)


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each key with its version count."""
    return keyed.latest_versions(keyed.accepted_profiles(_lines(spark, tables_dir)))


_LATEST_SQL = (
    "SELECT row_key, fname, lname, age FROM ("
    "SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY batch_time DESC, line_id DESC) AS rn "
    "FROM ({accepted})) WHERE rn = 1"
)


def keyed_cells_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile values as cells: one row per key and ``info:`` column."""
    return keyed.to_cells(current_profiles(spark, tables_dir))


KEYED_CELLS_PROFILES_SQL = (
    "SELECT row_key, 'info:fname' AS \"column\", fname AS value FROM (" + _LATEST_SQL.format(accepted=_ACCEPTED_SQL) + ") "
    "UNION ALL SELECT row_key, 'info:lname', lname FROM (" + _LATEST_SQL.format(accepted=_ACCEPTED_SQL) + ") "
    "UNION ALL SELECT row_key, 'info:age', age FROM (" + _LATEST_SQL.format(accepted=_ACCEPTED_SQL) + ")"
)


def keyed_value_as_of(spark: SparkSession, tables_dir: str, at: str = "2024-01-16 00:00:00") -> DataFrame:
    """The keyed profile table as it stood at ``at``."""
    versions = keyed.accepted_profiles(_lines(spark, tables_dir))
    return keyed.as_of(versions, at)


KEYED_VALUE_AS_OF_SQL = _LATEST_SQL.format(
    accepted=_ACCEPTED_SQL + " AND batch_time <= TIMESTAMP '2024-01-16 00:00:00'"
)
