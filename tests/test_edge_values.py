"""Values and names at the edge of what readers, writers and rules accept."""

import datetime as dt

from etlsmith.functions.network import network_label
from etlsmith.operators.jsonrecords import decode_json, split_decoded, text_schema
from etlsmith.plans.audits import published_changes, replace_values
from etlsmith.plans.people import publish_clean_people
from etlsmith.plans.storage import csv_writer_options
from etlsmith.session import unique_name
from etlsmith.sinks import tables
from etlsmith.sources.landed import landed_json_samples, landed_samples


def test_landed_files_in_subfolders_with_odd_names(spark, tmp_path):
    folder = tmp_path / "in box" / "landing" / "sample"
    (folder / "2024" / "a").mkdir(parents=True)
    header = "fname,lname,age,height,dated,timing"
    # Made-up sample files.
    files = {"x.csv": f"{header}\nann,lee,3,1.5,,\n", "2024/c d+e%20.TSV": "bo\tlee\t4\t\t\t\n", "2024/a/z.psv": "cy|lee|5|||\n", "2024/j.json": '{"fname":"di"}\nnot json\n', "2024/skip.log": "no\n"}
    for name, text in files.items():
        (folder / name).write_text(text)
    root = f"file://{tmp_path}/in box"
    got = sorted((r.file_name, r.fname, r.age) for r in landed_samples(spark, root).collect())
    assert got == [("landing/sample/2024/a/z.psv", "cy", 5), ("landing/sample/2024/c d+e%20.TSV", "bo", 4), ("landing/sample/x.csv", "ann", 3)]
    bad = f"file://{tmp_path}/bad"
    assert "di" in [r.fname for r in landed_json_samples(spark, root, bad).collect()]
    assert "not json" in [r.line for r in spark.read.parquet(bad).collect()]


def test_only_one_json_object_is_accepted(spark):
    good = ['{"f":"a"}', ' {"f":"a"}\r\n', '{"f":{"a":1}}', "{}"]
    # Deliberately malformed texts.
    bad = ['{"f":"a"}{"f":"b"}', '{"f":"a"} junk}', "{'f':'a'}", '{"f":NaN}', '{"f":1}],[{"f":1}', '{"f":1},{"f":2}', '{"f":1},"b":{"f":2}', '{"f":1}}', "[{}]", "7", "  "]
    rows = spark.createDataFrame([(t,) for t in good + bad], "payload string")
    accepted, rejected = split_decoded(decode_json(rows, "payload", text_schema(["f"])))
    assert sorted(r.payload for r in accepted.collect()) == sorted(good)
    assert sorted(r.payload for r in rejected.collect()) == sorted(bad)


def test_csv_keeps_values(spark, tmp_path):
    when = dt.datetime(2024, 1, 1, 10)
    names = [" ann ", "b\no", "\tcy", 'd"i', "e|f", "g\\", ""]
    rows = [(i, n, "x", 3, 1.5, when.date(), when) for i, n in enumerate(names)]
    schema = "sample_id bigint, fname string, lname string, age int, height double, dated date, timing timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"file://{tmp_path}/measurements.parquet")
    got = {r.sample_id: r.fname for r in csv_writer_options(spark, f"file://{tmp_path}").collect()}
    assert got == {i: n.strip(" ") for i, n in enumerate(names)}


def test_partition_values_of_any_kind(spark, tmp_path):
    name, place = unique_name("edge_partitions"), f"file://{tmp_path}/table"
    rows = spark.createDataFrame([(1, "x")], "v int, k string")
    tables.create_table(spark, name, rows.schema, ["k"], location=place)
    for value in ("10:30", "a b", "50%", "q'r"):
        tables.load_partition(rows, name, place, {"k": value})
    assert sorted(r.k for r in spark.table(name).collect()) == sorted(["10:30", "a b", "50%", "q'r"])
    dated, place = unique_name("edge_dates"), f"file://{tmp_path}/dated"
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 2))], "v int, d date")
    tables.create_table(spark, dated, rows.schema, ["d"], location=place)
    tables.overwrite_partition(rows.select("v"), dated, {"d": dt.date(2024, 1, 2)})
    assert spark.table(dated).first() == (1, dt.date(2024, 1, 2))
    for table in (name, dated):
        tables.drop_table(spark, table)


def test_repeated_run_keeps_one_copy_of_its_rejects(spark, tmp_path):
    # A made-up person whose email has no @.
    raw = spark.createDataFrame([(1, "a", "b", "p", "none", "1", None, None, "1.1.1.1", "f")], "record_id long, fname string, lname string, principal string, emailid string, mobile string, passport_make timestamp_ntz, passport_expire timestamp_ntz, ipaddress string, source_file string")
    name, base = unique_name("edge_people"), f"file://{tmp_path}"
    for _ in range(2):
        publish_clean_people(spark, raw, name, f"{base}/table", f"{base}/bad")
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{base}/bad").count() == 1
    tables.drop_table(spark, name)


def test_changes_between_runs(spark):
    schema = "fname string, lname string, emailid string, network string, priority string"
    earlier = spark.createDataFrame([("a", None, "e", "BNZ", "LOW"), ("b", "x", "e", "BNZ", "LOW"), ("c", "x", "e", "BNZ", "LOW")], schema)
    later = spark.createDataFrame([("a", None, "e", "BNZ", "CRITICAL"), ("b", "x", "e", "BNZ", "LOW"), ("B", "x", "e", "others", "LOW")], schema)
    got = {(r.fname, r.change, r.old_priority, r.new_priority) for r in published_changes(earlier, later).collect()}
    assert got == {("a", "moved", "LOW", "CRITICAL"), ("c", "gone", "LOW", None), ("B", "new", None, "LOW")}


def test_replaced_values_may_swap(spark):
    rows = spark.createDataFrame([("x", "y"), ("y", "N/A "), (None, "x y")], "a string, b string")
    assert [tuple(r) for r in replace_values(rows, {"x": "y", "y": "x"}).collect()] == [("y", "x"), ("x", "N/A "), (None, "x y")]
