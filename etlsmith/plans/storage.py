"""Jobs that write and read back files and catalog tables.

Each run writes under a fresh folder of the session's work root, so runs
never clash.  Partitioned tables carry dynamic partition overwrite in their
own options, so an overwrite never drops partitions that get no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlsmith.operators.cleansing import trim_strings
from etlsmith.session import fresh_dir, read_table, unique_name
from etlsmith.sinks import tables
from etlsmith.sinks.files import write_files
from etlsmith.sources.files import read_csv

MEASUREMENT_COLUMNS = (
    "sample_id", "fname", "lname", "age", "height", "dated", "timing",
    "timing_text", "text_zone", "batch_no",
)


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


def _in_table_order(df: DataFrame) -> DataFrame:
    return df.select(*MEASUREMENT_COLUMNS)


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw person records written to a Parquet folder (replacing it) and read back."""
    path = f"{fresh_dir(spark, 'parquet_roundtrip')}/people"
    write_files(read_table(spark, tables_dir, "person_records"), path, "parquet", mode="overwrite")
    return spark.read.parquet(path)


PARQUET_ROUNDTRIP_SQL = "SELECT * FROM person_records"


def orc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements written to an ORC folder (replacing it) and read back."""
    path = f"{fresh_dir(spark, 'orc_roundtrip')}/measurements"
    write_files(_measurements(spark, tables_dir), path, "orc", mode="overwrite")
    return spark.read.orc(path)


ORC_ROUNDTRIP_SQL = "SELECT * FROM measurements"

CSV_COLUMNS = "sample_id bigint, fname string, lname string, age int, height double, dated date, timing timestamp_ntz"
CSV_OPTIONS = {
    "nullValue": "NULL",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def csv_writer_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements as gzip pipe-separated text with a header and a NULL token, read back."""
    path = f"{fresh_dir(spark, 'csv_writer_options')}/measurements"
    cols = [f.split()[0] for f in CSV_COLUMNS.split(", ")]
    write_files(
        trim_strings(_measurements(spark, tables_dir).select(*cols)), path, "csv", mode="overwrite",
        header="true", sep="|", compression="gzip", **CSV_OPTIONS,
    )
    return read_csv(spark, path, CSV_COLUMNS, sep="|", header=True, multiLine="true", **CSV_OPTIONS)


CSV_WRITER_OPTIONS_SQL = """
SELECT sample_id, trim(fname) AS fname, trim(lname) AS lname, age, height, dated, timing FROM measurements
"""


def partitioned_files_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements written one folder per age, read back by partition discovery, counted per age."""
    path = f"{fresh_dir(spark, 'partitioned_files')}/by_age"
    write_files(_measurements(spark, tables_dir), path, "parquet", mode="overwrite", partition_by=["age"])
    back = spark.read.parquet(path)
    return back.groupBy(F.col("age").cast("int").alias("age")).agg(F.count(F.lit(1)).alias("rows"))


PARTITIONED_FILES_BY_AGE_SQL = "SELECT age, count(*) AS rows FROM measurements GROUP BY age"


def managed_table_reload(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Drop the table if it exists, save the measurements as a managed table, read it by name."""
    name = name or unique_name("measurements_managed")
    tables.drop_table(spark, name, if_exists=True)
    tables.save_table(_measurements(spark, tables_dir), name)
    return spark.table(name)


MANAGED_TABLE_RELOAD_SQL = "SELECT * FROM measurements"


def _batch_table(spark: SparkSession, job: str, schema: T.StructType) -> tuple[str, str]:
    name = unique_name(job)
    location = f"{fresh_dir(spark, job)}/table"
    tables.create_table(spark, name, schema, ["batch_no"], location=location)
    return name, location


def dynamic_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all measurements, then overwrite with the age-35 rows of batches 1 and 2.

    Only the partitions receiving rows are replaced; the rest keep all rows.
    """
    df = _measurements(spark, tables_dir)
    name, _ = _batch_table(spark, "dynamic_overwrite", df.schema)
    tables.insert(df, name)
    tables.overwrite_partitions(df.where((F.col("age") == 35) & F.col("batch_no").isin(1, 2)), name)
    return _in_table_order(spark.table(name))


DYNAMIC_PARTITION_OVERWRITE_SQL = """
WITH new_rows AS (SELECT * FROM measurements WHERE age = 35 AND batch_no IN (1, 2))
SELECT * FROM new_rows
UNION ALL
SELECT * FROM measurements WHERE batch_no NOT IN (SELECT DISTINCT batch_no FROM new_rows)
"""


def static_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all measurements, replace partition ``batch_no = 3`` with every age-35 row, read it."""
    df = _measurements(spark, tables_dir)
    name, _ = _batch_table(spark, "static_overwrite", df.schema)
    tables.insert(df, name)
    tables.overwrite_partition(df.where(F.col("age") == 35), name, {"batch_no": 3})
    return _in_table_order(spark.table(name).where(F.col("batch_no") == 3))


STATIC_PARTITION_OVERWRITE_SQL = "SELECT * REPLACE (3 AS batch_no) FROM measurements WHERE age = 35"


def recover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write partition folders under a table's location directly, recover them, count per batch."""
    df = _measurements(spark, tables_dir)
    name, location = _batch_table(spark, "recover_partitions", df.schema)
    write_files(df, location, "parquet", mode="append", partition_by=["batch_no"])
    tables.recover_partitions(spark, name)
    return spark.table(name).groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"))


RECOVER_PARTITIONS_SQL = "SELECT batch_no, count(*) AS rows FROM measurements GROUP BY batch_no"


def load_partition(spark: SparkSession, tables_dir: str, batch_no: int = 4) -> DataFrame:
    """Write one batch's rows straight into its partition folder, register it, read the table."""
    df = _measurements(spark, tables_dir)
    name, location = _batch_table(spark, "load_partition", df.schema)
    tables.load_partition(df.where(F.col("batch_no") == batch_no), name, location, {"batch_no": batch_no})
    return _in_table_order(spark.table(name))


LOAD_PARTITION_SQL = "SELECT * FROM measurements WHERE batch_no = 4"


def read_table_partition(spark: SparkSession, tables_dir: str, batch_no: int = 1) -> DataFrame:
    """Store measurements partitioned by batch and read one partition; only its files are scanned."""
    df = _measurements(spark, tables_dir)
    name, _ = _batch_table(spark, "read_partition", df.schema)
    tables.insert(df, name)
    return _in_table_order(spark.table(name).where(F.col("batch_no") == batch_no))


READ_TABLE_PARTITION_SQL = "SELECT * FROM measurements WHERE batch_no = 1"
