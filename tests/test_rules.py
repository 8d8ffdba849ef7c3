"""Edge cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from etlsmith.functions import (
    expiry_priority,
    make_principal,
    network_label,
    normalize_seconds,
    parse_dotted_timing,
    phone_status,
    prefix_ok,
    repair_phone,
    strict_ok,
    symbols_ok,
    wall_time_to_utc,
    years_until,
)
from etlsmith.operators.records import field_count, parse_delimited

# Made-up addresses for the test, one per edge case: (symbols, prefix, strict).
EMAIL_CASES = [
    ("Ada_Stone@example.com", True, True, True),
    ("a@mail.example.org", True, True, True),
    ("a@@example.com", False, False, False),
    ("a#example.com", False, False, False),
    ("a@#example.com", False, False, False),
    ("aexample.com", False, False, False),
    ("", False, False, False),
    ("a@my-site.example.com", True, False, True),
    ("a@site.example", True, True, False),
    ("a..b@example.com", True, True, False),
    ("a+b@example.com", True, False, False),
    ("a@example.com#x", False, True, False),
    ("a@localhost", True, False, False),
    ("a@example.com\n", True, True, False),
    (" a@example.com", True, False, False),
    ('"quoted@example.com', True, True, False),
    ("Zoë@example.com", True, False, False),
    (None, None, None, None),
]


def test_email_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in EMAIL_CASES], "e string")
    got = df.select("e", symbols_ok("e"), prefix_ok("e"), strict_ok("e")).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in EMAIL_CASES]


def test_phone_status_and_repair(spark):
    values = ["9812345678", "98123456789", "123", "abc", "", None, "N/A"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    got = df.select(phone_status("m"), repair_phone("m", 10, "left"), repair_phone("m", 10, "right")).collect()
    assert [r[0] for r in got] == ["valid", "invalid", "valid", "valid", "valid", "invalid", "valid"]
    assert got[1][1] == "9812345678" and got[1][2] == "8123456789"
    assert got[2][1] == got[2][2] == "123"
    assert got[5][1] is None and got[5][2] is None
    with pytest.raises(ValueError):
        repair_phone("m", 10, "middle")


def test_network_label(spark):
    values = ["190.1.1.1", "199.255.0.1", "189.1.1.1", "200.1.1.1", "19.1.1.1", "unknown", "", None,
              " 195.1.2.3", "195.1", "195", "256.10.1.1", "1.2.3.4.5", "+195.1.1.1"]
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [r[0] for r in df.select(network_label("ip")).collect()]
    assert got == ["BNZ", "BNZ", "others", "others", "others", "others", "others", "others",
                   "BNZ", "BNZ", "BNZ", "others", "others", "others"]


def test_years_and_priority(spark):
    as_of = dt.date(2024, 1, 1)
    days = [1093, 1094, -10, 0]
    rows = [(dt.datetime.combine(as_of + dt.timedelta(days=d), dt.time(23, 59, 59)),) for d in days] + [(None,)]
    df = spark.createDataFrame(rows, "expire timestamp_ntz")
    years = years_until("expire", "2024-01-01")
    got = df.select(years, expiry_priority(years, 3)).collect()
    assert [r[0] for r in got] == [2.99, 3.0, -0.03, 0.0, None]
    assert [r[1] for r in got] == ["CRITICAL", "LOW", "CRITICAL", "CRITICAL", "LOW"]


def test_principal(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Bo", "Stone"), ("Ada", "STONE"), ("İpek", "Holby"), (None, "x"), ("Ada", None)],
                               "f string, l string")
    got = [r[0] for r in df.select(make_principal("f", "l")).collect()]
    assert got[0] == "bostone@HADOOP.COM"
    assert got[1] == "adastone@HADOOP.COM"
    assert got[2] == "i̇peholby@HADOOP.COM"
    assert got[3] is None and got[4] is None


def test_field_counts(spark):
    lines = ["a,b,", ",,", "", "a,b", "a,b,c,d", "a,b,c"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, line string")
    counts = [r[0] for r in df.select(field_count("line")).collect()]
    assert counts == [3, 3, 1, 2, 4, 3]
    parsed = parse_delimited(df, "line", ["x", "y", "z"], ",", ["id"]).collect()
    assert [(r.id, r.x, r.y, r.z) for r in parsed] == [(0, "a", "b", ""), (1, "", "", ""), (5, "a", "b", "c")]


def test_dotted_timing(spark):
    values = ["2017-12-09 03.59.41.866991", "2017-12-09 03.59.41.123", "2017-13-09 03.59.41.123",
              "2017-02-30 03.59.41.123", "2017-12-09 03:59:41.123", "2017-12-09 03.59.41.12", "noon", "", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(parse_dotted_timing("t", True), parse_dotted_timing("t", False)).collect()
    assert got[0][0] == dt.datetime(2017, 12, 9, 3, 59, 41, 866991)
    assert got[1][0] == dt.datetime(2017, 12, 9, 3, 59, 41, 123000)
    assert got[0][1] == got[1][1] == dt.datetime(2017, 12, 9, 3, 59, 41)
    assert all(r[0] is None and r[1] is None for r in got[2:])


def test_times_do_not_depend_on_session_zone(spark):
    rows = [(dt.datetime(2024, 3, 10, 2, 30, 0, 999999),), (dt.datetime(2024, 11, 3, 1, 30),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    before = df.select(normalize_seconds("t")).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(normalize_seconds("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert [r[0] for r in after] == ["2024-03-10 02:30:00", "2024-11-03 01:30:00"]


def test_wall_time_to_utc_gaps_and_overlaps(spark):
    rows = [
        (dt.datetime(2024, 1, 15, 12, 0), "NZ"), (dt.datetime(2024, 7, 15, 12, 0), "NZ"),
        (dt.datetime(2024, 1, 15, 12, 0), "PST"), (dt.datetime(2024, 7, 15, 12, 0), "PST"),
        (dt.datetime(2024, 1, 15, 12, 0), "IST"),
        (dt.datetime(2024, 9, 29, 2, 30), "NZ"),   # inside the spring-forward gap
        (dt.datetime(2024, 11, 3, 1, 30), "PST"),  # repeated in autumn
        (None, "NZ"), (dt.datetime(2024, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, z string")
    got = [r[0] for r in df.select(wall_time_to_utc("t", "z")).collect()]
    assert got[:5] == [dt.datetime(2024, 1, 14, 23, 0), dt.datetime(2024, 7, 15, 0, 0),
                       dt.datetime(2024, 1, 15, 20, 0), dt.datetime(2024, 7, 15, 19, 0),
                       dt.datetime(2024, 1, 15, 6, 30)]
    assert got[5] == dt.datetime(2024, 9, 28, 14, 30)
    assert got[6] == dt.datetime(2024, 11, 3, 8, 30)
    assert got[7] is None and got[8] is None


def test_epoch_in_a_named_zone(spark):
    from etlsmith.functions.times import epoch_seconds, epoch_to_text

    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 12, 0),), (dt.datetime(2024, 7, 15, 12, 0),), (None,)],
                               "t timestamp_ntz")
    zone = "America/Los_Angeles"
    got = df.select(epoch_seconds("t", zone).alias("s")).select("s", epoch_to_text("s", zone)).collect()
    assert [tuple(r) for r in got] == [(1705348800, "2024-01-15 12:00:00"), (1721070000, "2024-07-15 12:00:00"),
                                       (None, None)]
    utc = df.select(epoch_seconds("t", "UTC")).collect()
    assert utc[0][0] == 1705320000


def test_clock_stamp_is_one_value_for_all_rows(spark):
    import os

    from etlsmith.plans.timekeeping import clock_stamp

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    fixed = clock_stamp(spark, tables_dir, as_of="2024-01-01 12:30:00").repartition(4)
    values = fixed.select("stamped_at", "stamped_on").distinct().collect()
    assert [tuple(v) for v in values] == [(dt.datetime(2024, 1, 1, 12, 30), dt.date(2024, 1, 1))]
    now = clock_stamp(spark, tables_dir).repartition(4)
    assert now.select("stamped_at", "stamped_on").distinct().count() == 1
    assert now.count() == fixed.count()
