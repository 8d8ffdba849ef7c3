"""Stream jobs on small message files built here, run with bounded triggers."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from etlsmith.streaming import jobs, keyed as keyed_stream
from etlsmith.streaming.sinks import  JsonLinesPartitionWriter
from tests.conftest import rows

NOW = "available_now"


def person(fname, lname, email, mobile="9812345678", expiry="2030-05-01 10:00:00.123456", ip="195.1.2.3"):
    # Made-up person for the test.
    return json.dumps({
        "fname": fname, "lname": lname, "email": email, "principal": f"{fname}@EXAMPLE.COM",
        "passport_make_date": "2020-05-01 10:00:00.123456", "passport_expiry_date": expiry,
        "ipaddress": ip, "mobile": mobile,
    })


# Made-up messages around the strict email rule: a domain without a top level, a tag, and a mark at the end fail.
FIRST_DELIVERY = [person("rook", "holt", "rook@home"), person("tern", "weir", "t-1@a-b.c.org"), person("sage", "fell", "sage+tag@home.org")]
SECOND_DELIVERY = [person("quill", "combe", "QUILL@Home.ORG"), person("wren", "tarn", "_w@home.info"),
                   person("yew", "scar", "yew@home.org."), person("zinnia", "beck", "z.z@home.nz")]


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame([(True, "pass"), (False, "fail")], "is_email_valid boolean, email_check string")


class FailingOnceWriter(JsonLinesPartitionWriter):
    """Fails the first time it writes a row of batch 0."""

    def __init__(self, target, marker):
        super().__init__(target)
        self.marker = marker

    def process(self, row):
        if self.epoch == 0 and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise OSError("write failed")
        super().process(row)

    def open(self, partition_id, epoch_id):
        self.epoch = epoch_id
        return super().open(partition_id, epoch_id)


class FailingLateWriter(JsonLinesPartitionWriter):
    """Fails at the last partition of the first attempt, when others may be written."""

    def __init__(self, target, marker, partition):
        super().__init__(target)
        self.marker, self.partition = marker, partition

    def open(self, partition_id, epoch_id):
        if partition_id == self.partition and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise OSError("open failed")
        return super().open(partition_id, epoch_id)


def test_spool_folder_is_archived(spark, tmp_path):
    spool, archive = tmp_path / "spool", tmp_path / "archive"
    (spool / "a").mkdir(parents=True)
    (spool / "a" / "one.txt").write_text("x 1\n\ny 2\n")
    (spool / "two.txt").write_text("z 3\r\n")
    (spool / "a" / "blank +%20é.txt").write_text("\n\n")
    root, out = f"file://{spool}", f"file://{tmp_path}/out"
    jobs.await_all(jobs.start_spool_ingest(spark, root, f"file://{archive}", out, f"file://{tmp_path}/ck", trigger=NOW))
    jobs.finish_spool(spark, f"file://{archive}", f"file://{tmp_path}/ck")
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("a/one.txt", "x 1"), ("a/one.txt", "y 2"), ("two.txt", "z 3\r")]
    left = [f for _, _, files in os.walk(spool) for f in files]
    archived = [f for _, _, files in os.walk(archive) for f in files]
    assert left == [] and sorted(archived) == ["blank +%20é.txt", "one.txt", "two.txt"]


def test_replayed_batch_adds_no_versions(spark, tmp_path):
    log = f"file://{tmp_path}/log"
    # Made-up profile lines for the test.
    batch = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "socket", "ada,stone,21"), (2, dt.datetime(2024, 1, 1), "dir", "a,b")],
        "line_id bigint, batch_time timestamp_ntz, channel string, line string")
    write = keyed_stream.log_writer(log)
    write(batch, 0)
    write(batch, 0)
    current = keyed_stream.current_table(spark, log).collect()
    assert [(r.row_key, r.versions) for r in current] == [("ada-21", 1)]


def test_keyed_table_reads_only_what_came_since_the_last_snapshot(spark, tmp_path):
    log, whole = f"file://{tmp_path}/log", f"file://{tmp_path}/whole"
    merging, plain = keyed_stream.log_writer(log, merge_every=3), keyed_stream.log_writer(whole, merge_every=1000)
    for n in range(8):
        # Made-up profile lines for the test; every second batch is older than the one before.
        time = dt.datetime(2024, 1, 10 - n if n % 2 else 10 + n)
        batch = spark.createDataFrame([(n, time, f"ada,v{n},21"), (100 + n, time, f"k{n},x,1"), (200 + n, time, "a,b")], "line_id long, batch_time timestamp_ntz, line string")
        for write in (merging, plain):
            write(batch, n)
            write(batch, n)
    current = keyed_stream.current_table(spark, log)
    assert rows(current.collect()) == rows(keyed_stream.current_table(spark, whole).collect())
    assert {r.row_key: (r.lname, r.versions) for r in current.collect()}["ada-21"] == ("v6", 8)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+ > 5", plan)
    assert {f.split("/")[-2] for f in current.inputFiles() if "upto=" in f} == {"upto=5"}


def test_compacted_snapshot_equals_current_table(spark, tmp_path):
    log, snapshot = f"file://{tmp_path}/log", f"file://{tmp_path}/snapshot"
    # Made-up profile lines for the test.
    first = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "ada,stone,21"), (2, dt.datetime(2024, 1, 1), "bo,lane,034")],
        "line_id bigint, batch_time timestamp_ntz, line string")
    second = spark.createDataFrame([(3, dt.datetime(2024, 1, 1, 0, 0, 10), "ada,STONE,21")],
                                   "line_id bigint, batch_time timestamp_ntz, line string")
    write = keyed_stream.log_writer(log)
    write(first, 0)
    write(second, 1)
    keyed_stream.compact(spark, log, snapshot)
    assert rows(spark.read.parquet(snapshot).collect()) == rows(keyed_stream.current_table(spark, log).collect())
    assert rows(spark.read.parquet(snapshot).collect()) == [("ada-21", "ada", "STONE", "21", 2),
                                                            ("bo-034", "bo", "lane", "034", 1)]
    with pytest.raises(Exception):
        keyed_stream.compact(spark, log, snapshot)
