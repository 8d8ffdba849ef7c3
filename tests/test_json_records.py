"""JSON encoding and decoding of rows and message payloads."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from etlsmith.operators.jsonrecords import JSON_OPTIONS, decode_messages, encode_json
from etlsmith.session import read_table
from tests.conftest import data_dir, rows


def test_encode_then_decode_gives_rows_back(spark):
    raw = read_table(spark, data_dir("odd"), "person_records").distinct()
    encoded = raw.select(encode_json(raw))
    decoded = encoded.select(F.from_json("value", raw.schema, JSON_OPTIONS).alias("r")).select("r.*")
    assert rows(decoded.collect()) == rows(raw.collect())
    sample = encoded.where(F.col("value").contains('"fname"')).first().value
    assert sample.index('"record_id"') < sample.index('"fname"')


def test_decode_quarantines_non_objects(spark):
    # Made-up payloads for the test, including deliberately broken ones.
    payloads = [
        '{"fname": "Ada", "email": "ada@example.com", "mobile": 9812345678, "note": "extra"}',
        '{"fname": "Bo", "lname": null}',
        '{"fname": "Z\\u00f6e"}',
        '{"fname": "Cy", "lna',
        "   ",
        "",
        None,
        "[1, 2]",
        "42",
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload string")
    good, bad = decode_messages(df)
    got = {r.id: r for r in good.collect()}
    assert set(got) == {0, 1, 2}
    assert got[0].mobile == "9812345678" and got[0].lname is None
    assert got[2].fname == "Zöe"
    assert sorted(r.id for r in bad.collect()) == [3, 4, 7, 8]


def test_numbers_keep_their_digits(spark):
    # Made-up payloads: numbers in every notation, and texts that only look like some.
    numbers = ["1.50", "1e3", "-0.0", "0", "12345678901234567890123", "1.0E+400"]
    texts = ['say \\" 1.50, 2', "a: 1.50, b", "\\\\", "\\u0031.50 " * 3000]
    payloads = [f'{{"fname": {n}, "lname": [{n}, "{n}"], "email":"{n}"}}' for n in numbers] + [f'{{"mobile": 7.10, "fname": "{t}"}}' for t in texts]
    good, bad = decode_messages(spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload string"))
    got = {r.id: r for r in good.collect()}
    assert bad.count() == 0
    for i, n in enumerate(numbers):
        assert (got[i].fname, got[i].lname, got[i].email) == (n, f'[{n},"{n}"]', n)
    for i, t in enumerate(texts, len(numbers)):
        assert (got[i].mobile, got[i].fname) == ("7.10", json.loads(f'"{t}"'))


def test_broken_numbers_stay_broken(spark):
    payloads = ['{"fname": 01}', "{1: 2}", '{"fname": 1 2}', '{"fname": -}', '{"fname": 1.}', '{"fname": "x 1']
    good, bad = decode_messages(spark.createDataFrame([(p,) for p in payloads], "payload string"))
    assert good.collect() == [] and bad.count() == len(payloads)
