"""Keyed version history: the newest line per key and the ten-version limit."""

from __future__ import annotations

import datetime as dt

from etlsmith.operators import keyed


def _lines(spark, batches):
    data, line_id = [], 0
    for b, lines in enumerate(batches):
        for line in lines:
            line_id += 1
            data.append((line_id, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=10 * b), line))
    return spark.createDataFrame(data, "line_id bigint, batch_time timestamp_ntz, line string")


def test_newest_line_per_key(spark):
    # Made-up lines: padded ages and upper case make other keys, and two lines have no three fields.
    lines = _lines(spark, [["kit,ash,34", "kit,oak,034", "kit,elm", "kit,elm,34,"], ["kit,fir,34"], ["Kit,yew,34", "kit,bay,34"]])
    versions = keyed.accepted_profiles(lines)
    current = {r.row_key: (r.lname, r.versions) for r in keyed.latest_versions(versions).collect()}
    assert current == {"kit-34": ("bay", 3), "kit-034": ("oak", 1), "Kit-34": ("yew", 1)}
    cells = [tuple(c) for c in keyed.to_cells(keyed.latest_versions(versions, count_col=None)).collect()]
    assert len(cells) == 9 and ("kit-034", "info:lname", "oak") in cells
    before = {r.row_key: r.lname for r in keyed.as_of(versions, "2024-01-01 00:00:05").collect()}
    assert before == {"kit-34": "ash", "kit-034": "oak"}


def test_ten_newest_versions(spark):
    lines = _lines(spark, [[f"eve,v{i},30"] for i in range(12)] + [["eve,x,030"]])
    history = keyed.version_history(keyed.accepted_profiles(lines)).collect()
    eve = sorted((r.version, r.lname) for r in history if r.row_key == "eve-30")
    assert [v for v, _ in eve] == list(range(1, 11))
    assert eve[0][1] == "v11" and eve[-1][1] == "v2"
    assert [r.row_key for r in history if r.row_key != "eve-30"] == ["eve-030"]
