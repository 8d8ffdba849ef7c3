"""Columns and types of landed files, found from what the files hold.

No schema is declared.  Every value is tested against every type, and a column has the
first type that all its values fit.  Such tests add up in any order, so one aggregation
over all lines covers any number of files, of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etlsmith.functions.times import DATE_TEXT, parse_timestamp_text
from etlsmith.operators.jsonrecords import is_one_object, text_map
from etlsmith.operators.records import split_fields
from etlsmith.session import settled
from etlsmith.sources.files import INTEGER_TEXT, read_lines, relative_name
from etlsmith.sources.landed import ROSTER_COLUMNS, SEPARATORS

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
LONG_FRACTION = r"(\.\d{6})\d+\z"

#: Column names of files without a header, by folder.
HEADERLESS = {"landing/roster/": [name for name, _ in ROSTER_COLUMNS]}


def type_tests(value: Column) -> dict[str, Column]:
    """For each type but text, from the narrowest on, whether ``value`` can be read as it."""
    return {
        "bigint": value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL_TEXT),
        "date": value.rlike(DATE_TEXT) & value.try_cast("date").isNotNull(),
        "timestamp": parse_timestamp_text(F.regexp_replace(value, LONG_FRACTION, "$1")).isNotNull(),
    }


def landed_lines(spark: SparkSession, root: str, folder: str = "landing") -> DataFrame:
    """Lines of all files below ``root/folder``: ``file_name`` relative to ``root``, ``place`` in the file, ``line``.

    Places rise within a file, but have gaps.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return read_lines(spark, f"{root}/{folder}").select(relative_name(root).alias("file_name"), place.alias("place"), F.col("value").alias("line"))


def _delimited(lines: DataFrame, separators: Mapping[str, str], headerless: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per line and named column; ``record`` is false for headers."""
    given = F.coalesce(*(F.when(F.col("file_name").startswith(folder), F.array(*map(F.lit, names))) for folder, names in headerless.items()), F.lit(None))
    split = F.coalesce(*(F.when(F.col("_extension") == e, split_fields("line", sep)) for e, sep in separators.items()))
    rows = lines.where(F.col("_extension").isin(*separators)).withColumn("_fields", split)
    first = rows.groupBy("file_name").agg(F.min(F.struct("place", "line", "_fields")).alias("first"))
    # A name that occurs twice stands for its first column.
    names = F.transform("_names", lambda name, i: F.when(F.array_position("_names", name) == i + 1, name))
    headers = first.select("file_name", F.when(given.isNull(), F.col("first.line")).alias("_header"), F.coalesce(given, "first._fields").alias("_names"))
    headers = settled(headers.withColumn("_names", names), "headers")
    cells = F.arrays_zip(F.col("_names").alias("name"), F.slice("_fields", F.lit(1), F.size("_names")).alias("value"))
    return (
        rows.join(headers, "file_name")
        .select("file_name", (~F.col("line").eqNullSafe(F.col("_header"))).alias("record"), F.explode(cells).alias("cell"))
        .select("file_name", "record", F.col("cell.name").alias("column_name"), "cell.value")
        .where("column_name is not null")
    )


def _json(lines: DataFrame) -> DataFrame:
    """One row per object and field, and one without a name per object."""
    objects = lines.where(F.col("_extension") == "json").where(is_one_object(F.col("line")))
    fields = F.concat(F.map_entries(text_map(F.col("line"))), F.expr("array(struct(cast(null as string) as key, cast(null as string) as value))"))
    return objects.select("file_name", F.explode(fields).alias("cell")).select("file_name", F.lit(True).alias("record"), F.col("cell.key").alias("column_name"), F.col("cell.value").alias("value"))


def schema_report(
    lines: DataFrame, separators: Mapping[str, str] = SEPARATORS, headerless: Mapping[str, Sequence[str]] = HEADERLESS,
) -> DataFrame:
    """One row per file and column: ``column_type``, and how many records have a value (``filled``) or not (``missing``).

    ``lines`` has ``file_name``, ``place`` and ``line``.  The file's extension gives its
    layout: one of ``separators``, or JSON lines; other files are left out.  The first line
    names the columns of a delimited file, and its repeats are no records.  Empty lines,
    surplus fields, a trailing carriage return and lines that are not one JSON object are
    ignored.  A column without any value is a ``string``.
    """
    line = F.regexp_replace("line", r"\r\z", "")
    lines = lines.withColumn("line", line).where("line <> ''").withColumn("_extension", F.lower(F.regexp_extract("file_name", r"\.([^./]+)\z", 1)))
    cells = _delimited(lines, separators, headerless).unionByName(_json(lines))
    value = F.when(F.col("record") & (F.trim("value") != ""), F.trim("value"))
    found = cells.select("file_name", "record", "column_name", value.alias("value")).groupBy("file_name", "column_name").agg(
        F.count_if("record").alias("records"), F.count("value").alias("filled"),
        *(F.every(F.when(F.col("value").isNotNull(), test)).alias(f"_{name}") for name, test in type_tests(F.col("value")).items()),
    )
    column_type = F.coalesce(*(F.when(F.col(f"_{name}"), name) for name in type_tests(F.col("value"))), F.lit("string"))
    objects = F.max(F.when(F.col("column_name").isNull(), F.col("records"))).over(Window.partitionBy("file_name"))
    return (
        found.withColumn("records", F.coalesce(objects, "records")).where("column_name is not null")
        .select("file_name", "column_name", column_type.alias("column_type"), "filled", (F.col("records") - F.col("filled")).alias("missing"))
    )
