"""Persons and account names against plain Python.  All records are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from etlsmith.operators import cleansing
from etlsmith.operators.components import connected
from etlsmith.operators.identity import best_records, link_people
from etlsmith.operators.joins import look_up
from etlsmith.operators.naming import unique_names
from etlsmith.plans.identity import REALM, unify_people, unique_principals
from etlsmith.session import read_table
from tests.conftest import data_dir

VALUES = ("fname", "lname", "emailid", "mobile", "ipaddress")


def roots(links):
    """Smallest member of each item's group, by plain union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def expected_people(rows):
    """People from raw rows given as dictionaries."""
    clean = []
    for row in rows:
        row = {k: (v.strip(" ") if isinstance(v, str) else v) for k, v in row.items()}
        row = {k: (None if v in ("", "N/A", "unknown") else v) for k, v in row.items()}
        row["mobile"] = row["mobile"][-10:] if re.fullmatch("[0-9]{10,11}", row["mobile"] or "") else None
        clean.append(row)
    first, links = {}, []
    for row in clean:
        links.append((row["record_id"], row["record_id"]))
        for key in (("email", row["emailid"] and row["emailid"].lower()), ("phone", row["mobile"])):
            if key[1] is not None:
                links.append((row["record_id"], first.setdefault(key, row["record_id"])))
    person, groups = roots(links), defaultdict(list)
    for row in sorted(clean, key=lambda r: r["record_id"]):
        groups[person[row["record_id"]]].append(row)
    people = set()
    for person_id, group in groups.items():
        pick = [next((r[c] for r in group if r[c] is not None), None) for c in VALUES]
        dated = [r for r in group if r["passport_expire"] is not None]
        last = max(dated, key=lambda r: (r["passport_expire"], -r["record_id"])) if dated else {}
        people.add((person_id, len({r["record_id"] for r in group}), *pick, last.get("passport_make"), last.get("passport_expire")))
    return people, person


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_people_equal_plain_grouping(spark, scale):
    rows = [r.asDict() for r in read_table(spark, data_dir(scale), "person_records").collect()]
    people, person = expected_people(rows)
    got = unify_people(spark, data_dir(scale), members=f"members_{scale.replace('.', '_')}")
    assert got.columns == ["person_id", "records", *VALUES, "passport_make", "passport_expire"]
    got = list(map(tuple, got.collect()))
    assert len(got) == len(people) and set(got) == people
    members = spark.table(f"members_{scale.replace('.', '_')}").collect()
    assert len(members) == len(person) and {r.record_id: r.person_id for r in members} == person


def test_chains_of_any_length_are_one_person(spark):
    order = list(range(400))
    random.Random(2).shuffle(order)
    rows = [(i, f"{n // 2}@x" if n % 2 else f"{n // 2}@X", f"{(n + 1) // 2:010d}") for n, i in enumerate(order)] + [(900, None, None), (901, None, None), (902, "alone@x", None), (902, None, "9999999999"), (903, None, "9999999999")]
    table = spark.createDataFrame(rows, "record_id long, emailid string, mobile string")
    for limit in (1 << 20, 100):
        got = {r.record_id: r.person_id for r in link_people(table, limit).collect()}
        assert got == {**dict.fromkeys(range(400), 0), 900: 900, 901: 901, 902: 902, 903: 902}


def test_components_of_random_graphs_and_stars(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(5000, 4000 + i) for i in range(600)] + [(7, 7), (None, 3), (8, None)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(edges, "a long, b long"), 50).collect()}
    assert got == roots((a, b) for a, b in edges if a is not None and b is not None and a != b)
    assert connected(spark.createDataFrame([], "a long, b long")).collect() == []


def test_look_up_keeps_every_row(spark):
    rows = [("hot", i) for i in range(500)] + [(None, i) for i in range(500)] + [(f"k{i}", i) for i in range(3000)]
    table = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2999", 3), ("other", 4)], "key string, found int")
    got = look_up(spark.createDataFrame(rows, "key string, n int"), table, "key").collect()
    known = {"hot": 1, "k1": 2, "k2999": 3}
    assert Counter(map(tuple, got)) == Counter((k, n, known.get(k)) for k, n in rows)


def check_names(rows):
    """``rows`` of base, sharing and principal."""
    sharing = Counter(base for base, *_ in rows if base is not None)
    for base, shared, principal in rows:
        assert shared == (sharing[base] if base is not None else None)
        assert principal is None if base is None else re.fullmatch(re.escape(base[: -len(REALM)]) + "[0-9]*" + re.escape(REALM), principal)
    names = [p for *_, p in rows if p is not None]
    assert len(set(names)) == len(names)
    assert {base for base, *_ in rows if base is not None} <= set(names)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_two_persons_share_a_principal(spark, scale):
    got = unique_principals(spark, data_dir(scale))
    assert got.columns == ["fname", "lname", "emailid", "base", "sharing", "principal"]
    rows = got.collect()
    check_names([tuple(r)[3:] for r in rows])
    people = cleansing.clean_people(read_table(spark, data_dir(scale), "person_records"))
    assert Counter(tuple(r)[:4] for r in rows) == Counter(map(tuple, people.select("fname", "lname", "emailid", "principal").collect()))


def test_names_with_digits_never_clash_and_stay_the_same(spark):
    stems = ["ann"] * 130 + ["ann1"] * 25 + ["ann12"] * 3 + ["ann001"] + ["bo9"] * 12 + ["bo"] + ["é"] * 2 + [""] * 3 + ["7"] * 2
    rows = [(i, None if i % 50 == 7 else s + REALM) for i, s in enumerate(stems)]
    one = unique_names(spark.createDataFrame(rows, "id int, base string"), "base", ["id"], REALM)
    check_names([tuple(r)[1:] for r in one.collect()])
    other = unique_names(spark.createDataFrame(rows[::-1], "id int, base string").repartition(7, F.col("id") % 3), "base", ["id"], REALM)
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, one.collect()))
    assert {r.principal for r in one.where(F.col("base") == "bo" + REALM).collect()} == {"bo" + REALM}
