"""Keyed tables with version history, read from a log of accepted lines.

A key's versions are its accepted lines ordered by an explicit order (event
time, then a sequence id), never by arrival, so replays and late lines do not
change the outcome.  All steps reduce per key before shuffling: the latest
value is a max over ``(order..., values...)`` structs and the newest-n history
is a ``row_number`` limit that Spark applies on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlsmith.operators.records import parse_delimited

PROFILE_FIELDS = ("fname", "lname", "age")


def row_key(*cols: Column | str, sep: str = "-") -> Column:
    """Fields joined by ``sep``; NULL when any field is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def accepted_profiles(
    lines: DataFrame,
    line_col: str = "line",
    sep: str = ",",
    names: Sequence[str] = PROFILE_FIELDS,
    keep: Sequence[str] = ("line_id", "batch_time"),
    key_fields: Sequence[str] = ("fname", "age"),
) -> DataFrame:
    """Lines with exactly three fields, as ``row_key`` plus the text fields and ``keep`` columns."""
    parsed = parse_delimited(lines, line_col, names, sep, keep)
    return parsed.withColumn("row_key", row_key(*key_fields))


def latest_versions(
    versions: DataFrame,
    key: str = "row_key",
    order: Sequence[str] = ("batch_time", "line_id"),
    values: Sequence[str] = PROFILE_FIELDS,
    count_col: str | None = "versions",
) -> DataFrame:
    """One row per key with the values of its newest version and, optionally, the version count."""
    newest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))
    aggs = [newest.alias("_newest")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = versions.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_newest.{v}").alias(v) for v in values]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def merged_versions(
    versions: DataFrame,
    key: str = "row_key",
    order: Sequence[str] = ("batch_time", "line_id"),
    values: Sequence[str] = PROFILE_FIELDS,
) -> DataFrame:
    """One row per key with its newest version and the sum of ``versions``, to be merged with later ones."""
    newest = F.max(F.struct(*order, *values)).alias("_newest")
    merged = versions.groupBy(key).agg(newest, F.sum("versions").alias("versions"))
    return merged.select(key, "_newest.*", "versions")


def version_history(
    versions: DataFrame,
    key: str = "row_key",
    order: Sequence[str] = ("batch_time", "line_id"),
    max_versions: int = 10,
) -> DataFrame:
    """The newest ``max_versions`` versions per key; ``version`` 1 is the newest."""
    window = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return (
        versions.withColumn("version", F.row_number().over(window))
        .where(F.col("version") <= max_versions)
    )


def as_of(
    versions: DataFrame,
    at: str,
    time_col: str = "batch_time",
    key: str = "row_key",
    order: Sequence[str] = ("batch_time", "line_id"),
    values: Sequence[str] = PROFILE_FIELDS,
) -> DataFrame:
    """The keyed table as it stood at ``at``: newest version per key among versions up to ``at``."""
    visible = versions.where(F.col(time_col) <= F.lit(at).cast("timestamp_ntz"))
    return latest_versions(visible, key, order, values, count_col=None)


def to_cells(
    current: DataFrame, key: str = "row_key", values: Sequence[str] = PROFILE_FIELDS, family: str = "info"
) -> DataFrame:
    """One ``(key, 'family:column', value)`` row per key and value column."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f"{family}:{v}").alias("column"), F.col(v).cast("string").alias("value"))
        for v in values
    ]))
    return current.select(key, cells.alias("_cell")).select(key, "_cell.column", "_cell.value")
