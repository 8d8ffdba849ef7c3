"""Jobs over city temperature readings: unit conversion, missing values, small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.functions.udf import register_sql_function
from etlsmith.functions.units import CELSIUS_TO_FAHRENHEIT_SQL_BODY, celsius_to_fahrenheit
from etlsmith.operators.quality import missing_value_report as missing_report
from etlsmith.session import fresh_dir, read_table, unique_name
from etlsmith.sinks import tables
from etlsmith.sinks.files import SAVE_MODES, write_files


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_temps")


def celsius_to_fahrenheit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average highs and lows converted to Fahrenheit with a column expression."""
    df = _readings(spark, tables_dir)
    return df.select(
        "reading_id", "city",
        celsius_to_fahrenheit("avg_high").alias("avg_high_f"),
        celsius_to_fahrenheit("avg_low").alias("avg_low_f"),
    )


CELSIUS_TO_FAHRENHEIT_SQL = """
SELECT reading_id, city, avg_high * 9.0::DOUBLE / 5.0::DOUBLE + 32.0::DOUBLE AS avg_high_f,
       avg_low * 9.0::DOUBLE / 5.0::DOUBLE + 32.0::DOUBLE AS avg_low_f
FROM city_temps
"""


def fahrenheit_sql_function(spark: SparkSession, tables_dir: str, name: str = "to_fahrenheit") -> DataFrame:
    """Register the conversion as a SQL function and call it from SQL text."""
    register_sql_function(spark, name, "value DOUBLE", "DOUBLE", CELSIUS_TO_FAHRENHEIT_SQL_BODY)
    view = unique_name("city_temps")
    _readings(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT reading_id, city, `{name}`(avg_high) AS high_f, `{name}`(avg_low) AS low_f FROM `{view}`"
    )


FAHRENHEIT_SQL_FUNCTION_SQL = """
SELECT reading_id, city, avg_high * 9.0::DOUBLE / 5.0::DOUBLE + 32.0::DOUBLE AS high_f,
       avg_low * 9.0::DOUBLE / 5.0::DOUBLE + 32.0::DOUBLE AS low_f
FROM city_temps
"""


def fill_missing(spark: SparkSession, tables_dir: str, value: str = "unknown") -> DataFrame:
    """NULL text values replaced by ``value``; numbers, NaN and dates untouched."""
    return _readings(spark, tables_dir).fillna(value)


FILL_MISSING_SQL = """
SELECT reading_id, coalesce(city, 'unknown') AS city, avg_high, avg_low, reading_date FROM city_temps
"""


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts per column of the readings."""
    return missing_report(_readings(spark, tables_dir))


MISSING_VALUE_REPORT_SQL = """
SELECT 'reading_id' AS column_name, count(*) FILTER (WHERE reading_id IS NULL) AS nulls, 0::BIGINT AS nans FROM city_temps
UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL), 0 FROM city_temps
UNION ALL SELECT 'avg_high', count(*) FILTER (WHERE avg_high IS NULL), count(*) FILTER (WHERE isnan(avg_high)) FROM city_temps
UNION ALL SELECT 'avg_low', count(*) FILTER (WHERE avg_low IS NULL), count(*) FILTER (WHERE isnan(avg_low)) FROM city_temps
UNION ALL SELECT 'reading_date', count(*) FILTER (WHERE reading_date IS NULL), 0 FROM city_temps
"""


def ctas_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table from a query (readings below freezing) and read it back."""
    name = unique_name("freezing_readings")
    freezing = _readings(spark, tables_dir).where(F.col("avg_low") < 0)
    tables.create_table_as(spark, name, freezing)
    return spark.table(name)


CTAS_TABLE_SQL = "SELECT * FROM city_temps WHERE avg_low < 0 AND NOT isnan(avg_low)"


def insert_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the readings to an empty table twice and count copies per reading."""
    readings = _readings(spark, tables_dir)
    name = unique_name("readings_appended")
    tables.create_table(spark, name, readings.schema, location=f"{fresh_dir(spark, 'insert_append')}/table")
    tables.insert(readings, name)
    tables.insert(readings, name)
    return spark.table(name).groupBy("reading_id").agg(F.count(F.lit(1)).alias("copies"))


INSERT_APPEND_SQL = "SELECT reading_id, 2::BIGINT AS copies FROM city_temps"


def save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each save mode does to a folder that already holds the readings.

    For each mode the readings are written to a new folder, then written again
    with that mode; the folder's row count and whether the second write failed
    are reported.
    """
    readings = _readings(spark, tables_dir)
    run = fresh_dir(spark, "save_modes")
    failed = {}
    for mode in SAVE_MODES:
        path = f"{run}/{mode}"
        write_files(readings, path, "parquet", mode="error")
        failed[mode] = False
        try:
            write_files(readings, path, "parquet", mode=mode)
        except Exception as exc:  # the 'error' mode refuses an existing folder
            if mode != "error" or "already exists" not in str(exc).lower():
                raise
            failed[mode] = True
    # One job counts every folder.
    folders = [spark.read.parquet(f"{run}/{mode}").select(F.lit(mode).alias("mode")) for mode in SAVE_MODES]
    counted = folders[0]
    for frame in folders[1:]:
        counted = counted.unionByName(frame)
    outcome = spark.createDataFrame(list(failed.items()), "mode string, second_failed boolean")
    rows_after = counted.groupBy("mode").agg(F.count(F.lit(1)).alias("rows_after"))
    return rows_after.join(outcome, "mode").select("mode", "rows_after", "second_failed")


SAVE_MODES_SQL = """
SELECT 'append' AS mode, 2 * count(*) AS rows_after, false AS second_failed FROM city_temps
UNION ALL SELECT 'overwrite', count(*), false FROM city_temps
UNION ALL SELECT 'ignore', count(*), false FROM city_temps
UNION ALL SELECT 'error', count(*), true FROM city_temps
"""
