"""The synthetic generator: exact invariants, determinism and the written layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from etlsmith.functions.emails import prefix_ok
from etlsmith.operators.synthetic import BAD_EMAIL_SUFFIXES, EMAIL_SUFFIXES, generate_people
from tests.conftest import rows


def test_invariants(spark):
    n = 3000
    df = generate_people(spark, n, seed=7, as_of="2024-01-01")
    stats = df.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("ids"), F.min("id"), F.max("id"),
        F.count_if((F.length("mobile") == 11) != (F.col("id") % 5 == 0)).alias("bad_mobile"),
        F.count_if(~F.col("mobile").rlike("^9?98[0-9]{8}$")).alias("bad_digits"),
        F.min(F.datediff(F.to_date("passport_expire"), F.lit("2024-01-01").cast("date"))).alias("min_days"),
        F.max(F.datediff(F.to_date("passport_expire"), F.lit("2024-01-01").cast("date"))).alias("max_days"),
        F.count_if(F.col("passport_make") != F.col("passport_expire") - F.expr("INTERVAL 10 YEARS")).alias("bad_make"),
        F.count_if(F.col("principal") != F.concat("fname", F.lit("@EXAMPLE.COM"))).alias("bad_principal"),
        F.count_if(~prefix_ok("emailid")).alias("bad_emails"),
    ).first()
    assert (stats.n, stats.ids, stats[2], stats[3]) == (n, n, 0, n - 1)
    assert stats.bad_mobile == 0 and stats.bad_digits == 0
    assert 30 <= stats.min_days and stats.max_days <= 3041
    assert stats.bad_make == 0 and stats.bad_principal == 0
    assert abs(stats.bad_emails / n - 6 / 19) < 0.04
    octets = df.select(F.split("ipaddress", r"\.").alias("o")).select(
        F.size("o").alias("k"), *[F.col("o")[i].cast("int").alias(f"o{i}") for i in range(4)])
    assert octets.where((F.col("k") != 4) | F.greatest("o0", "o1", "o2", "o3").__gt__(255)).count() == 0
    suffixes = df.select(F.expr("substring(emailid, length(fname) + length(lname) + 2)").alias("s")).distinct()
    assert df.where(~F.col("emailid").startswith(F.concat("fname", F.lit("_"), "lname"))).count() == 0
    assert {r.s for r in suffixes.collect()} <= set(EMAIL_SUFFIXES)
    assert len(EMAIL_SUFFIXES) == 19 and len(BAD_EMAIL_SUFFIXES) == 6


def test_deterministic_across_partitioning(spark):
    a = generate_people(spark, 500, seed=3, num_partitions=1)
    b = generate_people(spark, 500, seed=3, num_partitions=9)
    c = generate_people(spark, 500, seed=4)
    assert rows(a.collect()) == rows(b.collect())
    assert rows(a.collect()) != rows(c.collect())
