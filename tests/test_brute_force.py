"""The cleansing pipeline and keyed versions against plain Python versions, on random odd rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from etlsmith.operators import cleansing, keyed
from tests.conftest import rows

PREFIX = re.compile(r'"?[A-Za-z0-9`.?{}_-]+@[A-Za-z0-9_]+\.[A-Za-z0-9_]+')
AS_OF = dt.date(2024, 1, 1)


def random_people(seed: int, n: int):
    """Made-up person rows for the test, deliberately dirty."""
    rnd = random.Random(seed)
    firsts = ["Ada", " Ada", "ada", "Bo", "Zoë", "İpek", None, "Cy "]
    lasts = ["Stone", "stone ", "Lane", None, "O'Hara"]
    emails = ["x@mail.example.com", " x@mail.example.com", "x@@mail.example.com", "x#mail.example.com",
              "xmail.example.com", "x@mail", "x@mail.example.com#x", '"x@a.b', None, "x+y@a.b", "X@A.B "]
    mobiles = ["9812345678", "98123456789", "N/A", "", None, "12345"]
    ips = ["190.1.1.1", "199.0.0.1", " 195.2.3.4", "189.1.1.1", "unknown", "", None, "195", "256.1.1.1"]
    out = []
    for rid in range(n):
        expire = None if rnd.random() < 0.1 else dt.datetime(2024, 1, 1) + dt.timedelta(
            days=rnd.randint(-400, 3000), microseconds=rnd.randint(0, 86_399_999_999))
        row = (rid, rnd.choice(firsts), rnd.choice(lasts), "p@EXAMPLE.COM", rnd.choice(emails),
               rnd.choice(mobiles), None if expire is None else expire - dt.timedelta(days=3652),
               expire, rnd.choice(ips), f"file-{rid % 3}")
        out.append(row)
        if rnd.random() < 0.2:
            out.append(row)  # a file delivered twice repeats the row
    return out


def python_clean(raw):
    def trim(v):
        return v.strip(" ") if isinstance(v, str) else v

    best = {}
    for r in raw:
        rid, f, l, _, e, m, make, expire, ip, _ = r
        f, l, e, m, ip = trim(f), trim(l), trim(e), trim(m), trim(ip)
        if e is None or not PREFIX.match(e):
            continue
        key = (f, l, e)
        if key not in best or rid < best[key][0]:
            best[key] = (rid, f, l, e, m, make, expire, ip)
    out = []
    for rid, f, l, e, m, make, expire, ip in best.values():
        years = None if expire is None else round((expire.date() - AS_OF).days / 365 + 1e-12, 2)
        head = (ip or "").split(".")[0]
        network = "BNZ" if head.isdigit() and head.isascii() and 190 <= int(head) <= 199 else "others"
        principal = None if f is None or l is None else f[:3].lower() + l.lower() + "@HADOOP.COM"
        out.append((
            f, l, principal, e, None if m is None else m[:10],
            None if make is None else make.strftime("%Y-%m-%d %H:%M:%S"),
            None if expire is None else expire.strftime("%Y-%m-%d %H:%M:%S"),
            ip, years, network, "CRITICAL" if years is not None and years < 3 else "LOW",
        ))
    return out


SCHEMA = ("record_id bigint, fname string, lname string, principal string, emailid string, mobile string, "
          "passport_make timestamp_ntz, passport_expire timestamp_ntz, ipaddress string, source_file string")


def test_clean_people_matches_python(spark):
    for seed in (1, 2, 3):
        raw = random_people(seed, 400)
        got = cleansing.clean_people(spark.createDataFrame(raw, SCHEMA).repartition(3), "2024-01-01")
        assert rows(got.collect()) == rows(python_clean(raw))


def test_keyed_versions_match_python(spark):
    rnd = random.Random(7)
    # Made-up profile lines for the test, with bad field counts and padded ages.
    lines = []
    for line_id in range(500):
        fields = [rnd.choice(["ada", "bo", "Ada", ""]), rnd.choice(["x", "Y", ""]), rnd.choice(["21", "021", "34"])]
        if rnd.random() < 0.15:
            fields = fields[: rnd.choice([1, 2])] if rnd.random() < 0.5 else fields + ["extra"]
        when = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=10 * rnd.randint(0, 30))
        lines.append((line_id, when, ",".join(fields)))
    df = spark.createDataFrame(lines, "line_id bigint, batch_time timestamp_ntz, line string").repartition(4)
    versions = keyed.accepted_profiles(df)

    by_key = {}
    for line_id, when, line in lines:
        parts = line.split(",")
        if len(parts) == 3:
            by_key.setdefault(parts[0] + "-" + parts[2], []).append((when, line_id, *parts))
    expected_current, expected_history, expected_as_of = [], [], []
    cut = dt.datetime(2024, 1, 1, 0, 2, 30)
    for key, vs in by_key.items():
        vs.sort(reverse=True)
        expected_current.append((key, *vs[0][2:], len(vs)))
        expected_history += [(key, i + 1, *v[2:], v[0], v[1]) for i, v in enumerate(vs[:10])]
        older = [v for v in vs if v[0] <= cut]
        if older:
            expected_as_of.append((key, *older[0][2:]))
    assert rows(keyed.latest_versions(versions).collect()) == rows(expected_current)
    history = keyed.version_history(versions).select("row_key", "version", "fname", "lname", "age", "batch_time", "line_id")
    assert rows(history.collect()) == rows(expected_history)
    assert rows(keyed.as_of(versions, str(cut)).collect()) == rows(expected_as_of)
