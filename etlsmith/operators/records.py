"""Delimited records held as text lines, and header removal for landed files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str = ",", limit: int = -1) -> Column:
    """Split on the literal ``sep``, keeping empty and trailing fields.

    With a positive ``limit`` there are at most that many fields and the last
    one holds the rest of the line.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, re.escape(sep), limit)


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields: separators plus one; an empty line has one field."""
    return F.size(split_fields(line, sep))


def parse_delimited(
    df: DataFrame, line_col: str, names: Sequence[str], sep: str = ",", keep: Sequence[str] = ()
) -> DataFrame:
    """Lines with exactly ``len(names)`` fields, split into named text fields.

    No trimming, quoting or casting.  ``keep`` names other columns to carry.
    """
    fields = split_fields(line_col, sep)
    return (
        df.withColumn("_fields", fields)
        .where(F.size("_fields") == len(names))
        .select(*keep, *[F.col("_fields").getItem(i).alias(n) for i, n in enumerate(names)])
    )


def field_count_rejects(
    df: DataFrame, line_col: str, expected: int, sep: str = ",", keep: Sequence[str] = ()
) -> DataFrame:
    """Lines whose field count is not ``expected``, unchanged, with ``fields``, their count."""
    return (
        df.withColumn("fields", field_count(line_col, sep))
        .where(F.col("fields") != expected)
        .select(*keep, line_col, "fields")
    )


def remove_header_lines(
    df: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    has_header: Column | None = None,
) -> DataFrame:
    """Drop every line equal to its file's first line, in files where ``has_header`` holds.

    Comparison is exact.  The headers (one per file) are anti-joined on
    ``(file, line)``, so a file holding most of the rows is still spread over
    many tasks; adaptive execution broadcasts the header side when it is small.
    """
    first = df.where(F.col(line_no_col) == 1)
    if has_header is not None:
        first = first.where(has_header)
    headers = first.select(F.col(file_col).alias("_h_file"), F.col(line_col).alias("_h_line"))
    cond = (F.col(file_col) == F.col("_h_file")) & (F.col(line_col) == F.col("_h_line"))
    return df.join(headers, cond, "left_anti")
