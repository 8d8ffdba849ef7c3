"""The report on landed files against plain Python, on given files and on made-up ones."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from etlsmith.session import read_table
from etlsmith.sources.schemas import landed_lines, schema_report
from tests.conftest import data_dir

SEPARATORS = {"csv": ",", "tsv": "\t", "psv": "|", "txt": " "}


def parses(text, form):
    try:
        return bool(dt.datetime.strptime(text, form))
    except ValueError:
        return False


def narrowest(values):
    def fits(test):
        return all(map(test, values))

    if not values:
        return "string"
    if fits(lambda v: re.fullmatch("[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63):
        return "bigint"
    if fits(lambda v: re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v)):
        return "double"
    if fits(lambda v: re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and parses(v, "%Y-%m-%d")):
        return "date"
    if fits(lambda v: re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", v) and parses(v[:19], "%Y-%m-%d %H:%M:%S")):
        return "timestamp"
    return "string"


def records_of(name, lines):
    """Column names and records (dictionaries of texts) of one file; none for files of other kinds."""
    lines = [x for x in (line.removesuffix("\r") for line in lines) if x]
    kind = name.rsplit(".", 1)[-1]
    if kind == "json":
        records = []
        for line in lines:
            try:
                value = json.loads(line, parse_float=str, parse_int=str)
            except ValueError:
                continue
            if isinstance(value, dict):
                records.append({k: v if isinstance(v, str) or v is None else json.dumps(v) for k, v in value.items()})
        return dict.fromkeys(k for r in records for k in r), records
    if kind not in SEPARATORS or not lines:
        return {}, []
    if name.startswith("landing/roster/"):
        names = ["name", "gender", "age", "language"]
    else:
        names = lines[0].split(SEPARATORS[kind])
        lines = [x for x in lines if x != lines[0]]
    return names, [dict(zip(names, line.split(SEPARATORS[kind]))) for line in lines]


def expected(files):
    report = set()
    for name, lines in files.items():
        names, records = records_of(name, lines)
        for column in names:
            values = [v for v in ((r.get(column) or "").strip(" ") for r in records) if v]
            report.add((name, column, narrowest(values), len(values), len(records) - len(values)))
    return report


def write(root, files):
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines), encoding="utf-8", newline="")
    return str(root)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_files(spark, scale, tmp_path):
    files = {}
    for r in read_table(spark, data_dir(scale), "text_files").distinct().orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    got = schema_report(landed_lines(spark, write(tmp_path, files)))
    assert got.columns == ["file_name", "column_name", "column_type", "filled", "missing"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(files)


FILES = {
    "landing/a/types.csv": ["int,big,frac,day,time,mixed,none,,text", "1,1,1,2024-02-29,2024-01-01 00:00:00,1,,x,é", " +2 ,99999999999999999999,-2.5e3,2023-01-31,2024-01-01 23:59:59.1234567,2024-01-01, ,,1", "int,big,frac,day,time,mixed,none,,text", "3"],
    "landing/a/wrong.csv": ["day,time,dot,surplus", "2023-02-29,2024-01-01 25:00:00,1.,1,2,3", "2023-02-28,2024-01-01 05:00:00,2,"],
    "landing/a/header only.psv": ["a|b"],
    "landing/a/blank.tsv": ["", "\r", ""],
    "landing/a/returns.tsv": ["a\tb\r", "1\t2\r", "a\tb", "", "3\t\r"],
    "landing/a/other.xml": ["<a/>"],
    "landing/roster/one.txt": ["name gender age language", "Ann  7 en", "Bo m 8"],
    "landing/b/rows.json": ['{"a": 1.50, "b": "7", "c": null, "é": true}', "[1]", '{"a": "x"', "", '{"a": 2, "d": {"e": [1]}, "b": " "}', "{}", '{"a": 1} {"a": 2}'],
    "landing/b/none.json": ["text", "{}"],
}


def test_made_up_files(spark, tmp_path):
    got = schema_report(landed_lines(spark, write(tmp_path, FILES)))
    assert {tuple(r) for r in got.where("column_name <> 'd'").collect()} == {r for r in expected(FILES) if r[1] != "d"}
    assert [tuple(r)[2:] for r in got.where("column_name = 'd'").collect()] == [("string", 1, 2)]


def test_a_file_read_in_many_parts_has_one_header(spark, tmp_path):
    lines = ["n,t"] + [f"{i},text {i}" for i in range(20_000)]
    root = write(tmp_path, {"landing/long.csv": lines})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert {tuple(r)[1:] for r in schema_report(landed_lines(spark, root)).collect()} == {("n", "bigint", 20_000, 0), ("t", "string", 20_000, 0)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_names_that_occur_twice_stand_for_the_first_column(spark):
    lines = spark.createDataFrame([("x.csv", 1, "a,b,a"), ("x.csv", 2, "1,2,z")], "file_name string, place int, line string")
    assert {tuple(r)[1:] for r in schema_report(lines.repartition(3, F.col("place"))).collect()} == {("a", "bigint", 1, 0), ("b", "bigint", 1, 0)}
