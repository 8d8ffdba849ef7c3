"""Catalog tables: declare, load, overwrite partitions, recover partitions.

Tables are ``USING parquet`` data source tables that carry their partition
overwrite mode in their own options, so the session setting cannot change
what an overwrite does.  ``dynamic`` (the default) replaces only the
partitions that receive rows, and untouched partitions keep their data;
``static`` replaces the whole table, for tables recomputed in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from etlsmith.session import unique_name


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value}'"
    if isinstance(value, dt.date):
        return f"DATE'{value}'"
    return str(value)


def _make_folder(spark: SparkSession, location: str) -> None:
    """Create the table's folder up front, so declaring the table finds it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{_quote(name)}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    fmt: str = "parquet",
    overwrite_mode: str = "dynamic",
) -> None:
    """Declare a table if it does not exist; partition columns go last, as Spark stores them."""
    if overwrite_mode not in ("dynamic", "static"):
        raise ValueError(f"overwrite_mode must be 'dynamic' or 'static', not {overwrite_mode!r}")
    parts = list(partition_by)
    fields = [f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    sql = f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING {fmt}"
    if parts:
        sql += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in parts) + ")"
    if location:
        _make_folder(spark, location)
        sql += f" LOCATION {_literal(location)}"
    sql += f" OPTIONS ('partitionOverwriteMode' '{overwrite_mode}')"
    spark.sql(sql)


def table_order(spark: SparkSession, name: str) -> list[str]:
    """Column names of a table in stored order (partition columns last)."""
    return [f.name for f in spark.table(name).schema.fields]


def insert(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert rows by name (columns are reordered to the table's order first)."""
    spark = df.sparkSession
    df.select(*table_order(spark, name)).write.insertInto(name, overwrite=overwrite)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace the partitions of a dynamic table that receive rows; others keep their data."""
    insert(df, name, overwrite=True)


def replace_table(df: DataFrame, name: str) -> None:
    """Replace every row of a table declared with ``overwrite_mode='static'``."""
    insert(df, name, overwrite=True)


def overwrite_partition(df: DataFrame, name: str, spec: Mapping[str, object]) -> None:
    """Replace one static partition with the rows of ``df`` (which lacks the partition columns)."""
    spark = df.sparkSession
    view = unique_name("partition_rows")
    data_cols = [c for c in table_order(spark, name) if c not in spec]
    df.select(*data_cols).createOrReplaceTempView(view)
    try:
        where = ", ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())
        cols = ", ".join(f"`{c}`" for c in data_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({where}) SELECT {cols} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders found under the table's location."""
    spark.catalog.recoverPartitions(name)


def add_partition(spark: SparkSession, name: str, spec: Mapping[str, object], folder: str | None = None) -> None:
    """Register one partition whose folder was written directly, under the table or in ``folder``."""
    where = ", ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())
    at = f" LOCATION {_literal(folder)}" if folder else ""
    spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS PARTITION ({where}){at}")


def load_partition(df: DataFrame, name: str, location: str, spec: Mapping[str, object], fmt: str = "parquet") -> None:
    """Write files for one partition straight into its ``k=v`` folder, then register it."""
    folder = location.rstrip("/") + "/" + "/".join(f"{k}={quote(str(v), safe=' -_.,+@')}" for k, v in spec.items())
    df.drop(*spec.keys()).write.mode("overwrite").format(fmt).save(folder)
    add_partition(df.sparkSession, name, spec, folder)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Store rows as a managed table, replacing any table of that name."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_table_as(spark: SparkSession, name: str, query: DataFrame, fmt: str = "parquet") -> None:
    """``CREATE TABLE ... AS SELECT`` from a DataFrame."""
    view = unique_name("ctas_source")
    query.createOrReplaceTempView(view)
    try:
        spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt} AS SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)
