"""Layouts of the files that deliveries leave in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlsmith.functions.times import TIMESTAMP_MICROS_TEXT
from etlsmith.sources.files import read_delimited, read_json_lines

SEPARATORS = {"csv": ",", "tsv": "\t", "psv": "|", "txt": " "}
PEOPLE_COLUMNS = [
    ("fname", "string"), ("lname", "string"), ("principal", "string"), ("emailid", "string"),
    ("mobile", "string"), ("passport_make", "timestamp_ntz", TIMESTAMP_MICROS_TEXT),
    ("passport_expire", "timestamp_ntz", TIMESTAMP_MICROS_TEXT), ("ipaddress", "string"),
]
SAMPLE_COLUMNS = [
    ("fname", "string"), ("lname", "string"), ("age", "int"), ("height", "double"),
    ("dated", "date"), ("timing", "timestamp_ntz"),
]
SAMPLE_JSON_COLUMNS = [(name, "bigint" if name == "age" else kind) for name, kind in SAMPLE_COLUMNS]
ROSTER_COLUMNS = [("name", "string"), ("gender", "string"), ("age", "bigint"), ("language", "string")]


def _separators(*extensions: str) -> dict[str, str]:
    return {e: SEPARATORS[e] for e in extensions}


def landed_people(spark: SparkSession, root: str) -> DataFrame:
    """People rows of every delimited file below ``root/landing/people``."""
    return read_delimited(spark, f"{root}/landing/people", _separators("csv", "tsv", "psv"), PEOPLE_COLUMNS, name_root=root)


def landed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample rows of every delimited file below ``root/landing/sample``."""
    return read_delimited(spark, f"{root}/landing/sample", _separators("csv", "tsv", "psv", "txt"), SAMPLE_COLUMNS, name_root=root)


def landed_roster(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the headerless roster files below ``root/landing/roster``, fields split on single spaces."""
    return read_delimited(spark, f"{root}/landing/roster", " ", ROSTER_COLUMNS, header=False, trim=False, strip_cr=False, skip_empty=False, name_root=root)


def landed_json_samples(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Sample rows of the JSON-lines files below ``root/landing/sample``; other lines go to the ``quarantine`` folder."""
    rows, rejects = read_json_lines(spark, f"{root}/landing/sample", SAMPLE_JSON_COLUMNS, name_root=root)
    rejects.write.mode("overwrite").parquet(quarantine)
    return rows
