"""Tables and files: recovery, reload, partition overwrite, writer options, delimited and JSON-lines reads."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

from etlsmith.plans import storage
from etlsmith.session import read_table
from etlsmith.sinks import tables
from etlsmith.sinks.files import write_files
from tests.conftest import data_dir, rows


def _measurements(spark):
    return read_table(spark, data_dir("odd"), "measurements")


def test_recovery_makes_direct_writes_visible(spark, tmp_path):
    df = _measurements(spark)
    location = f"file://{tmp_path}/t"
    tables.create_table(spark, "recover_t", df.schema, ["batch_no"], location=location)
    write_files(df, location, "parquet", mode="append", partition_by=["batch_no"])
    assert spark.table("recover_t").count() == 0
    tables.recover_partitions(spark, "recover_t")
    assert spark.table("recover_t").count() == df.count()
    spark.sql("DROP TABLE recover_t")


def test_managed_reload_twice_gives_one_copy(spark):
    first = rows(storage.managed_table_reload(spark, data_dir("odd"), name="reload_t").collect())
    second = rows(storage.managed_table_reload(spark, data_dir("odd"), name="reload_t").collect())
    assert first == second and len(first) == _measurements(spark).count()
    spark.sql("DROP TABLE reload_t")


def test_dynamic_overwrite_ignores_session_setting(spark, tmp_path):
    df = _measurements(spark)
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "STATIC")
    try:
        tables.create_table(spark, "dyn_t", df.schema, ["batch_no"], location=f"file://{tmp_path}/t")
        tables.insert(df, "dyn_t")
        tables.overwrite_partitions(df.where("batch_no = 1 AND age = 35"), "dyn_t")
        counts = {r.batch_no: r[1] for r in spark.table("dyn_t").groupBy("batch_no").count().collect()}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
        spark.sql("DROP TABLE IF EXISTS dyn_t")
    expected = {r.batch_no: r[1] for r in df.groupBy("batch_no").count().collect()}
    expected[1] = df.where("batch_no = 1 AND age = 35").count()
    assert counts == expected


def test_csv_files_are_gzip_with_header(spark):
    df = storage.csv_writer_options(spark, data_dir("sf0.001"))
    path = df.inputFiles()[0].replace("file://", "").replace("file:", "")
    assert path.endswith(".gz")
    with gzip.open(path, "rt") as f:
        assert f.readline().strip() == "sample_id|fname|lname|age|height|dated|timing"


def test_partitioned_files_have_one_level_per_age(spark):
    storage.partitioned_files_by_age(spark, data_dir("sf0.001")).collect()
    from etlsmith.session import work_root

    root = work_root(spark).replace("file:", "")
    folders = glob.glob(os.path.join(root, "etlsmith", "partitioned_files-*", "by_age", "age=*"))
    assert folders and all(os.path.isdir(f) for f in folders)
