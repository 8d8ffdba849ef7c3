"""Laws the jobs must keep, and the plans they must produce."""

from __future__ import annotations

from pyspark.sql import functions as F

from etlsmith.operators import cleansing, dedup, quality
from etlsmith.plans import people, storage
from etlsmith.session import read_table
from tests.conftest import data_dir, rows

PEOPLE = ["fname", "lname", "emailid"]


def _raw(spark, scale="odd"):
    return read_table(spark, data_dir(scale), "person_records")


def test_rejects_plus_accepted_is_input(spark):
    raw = _raw(spark)
    assert cleansing.email_rejects(raw).count() + cleansing.accepted_rows(raw).count() == raw.count()


def test_deduplicate_is_idempotent_and_complete(spark):
    once = dedup.deduplicate(_raw(spark), PEOPLE, ["record_id"])
    twice = dedup.deduplicate(once, PEOPLE, ["record_id"])
    assert rows(once.collect()) == rows(twice.collect())
    assert dedup.duplicate_groups(once, PEOPLE).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    raw = _raw(spark)
    a = cleansing.clean_people(raw)
    b = cleansing.clean_people(raw.repartition(7, "source_file"))
    c = cleansing.clean_people(raw.repartition(3))
    assert rows(a.collect()) == rows(b.collect()) == rows(c.collect())


def test_quality_report_agrees_with_clean_people(spark):
    raw = _raw(spark)
    report = quality.run_report(raw).first()
    assert report.distinct_people == cleansing.clean_people(raw).count()
    per_file = quality.report_by_file(raw).agg(
        F.sum("input_rows"), F.sum("long_phones"), F.sum("accepted_rows")).first()
    assert tuple(per_file) == (report.input_rows, report.long_phones, report.accepted_rows)


def test_approx_distinct_within_five_percent(spark):
    raw = _raw(spark, "sf0.01")
    exact = quality.distinct_keys(raw).first().all_keys
    for parts in (1, 5, 13):
        est = quality.approx_distinct_keys(raw.repartition(parts)).first()
        assert abs(est.approx_people - exact) <= 0.05 * exact
        assert est.exact_rows == raw.count()


def test_cleansing_plan_has_one_shuffle_and_no_python(spark):
    plan = cleansing.clean_people(_raw(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan


def test_partition_read_touches_one_partition(spark):
    df = storage.read_table_partition(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_no" in plan and "(batch_no#" in plan
    assert df.select("batch_no").distinct().collect() == [(1,)]


def test_clean_people_republish_is_idempotent_and_keeps_other_partitions(spark, tmp_path):
    raw = _raw(spark)
    base = f"file://{tmp_path}"
    table = "people_clean_republish"
    first = people.publish_clean_people(spark, raw, table, f"{base}/t", f"{base}/q").collect()
    before = rows(first)
    again = people.publish_clean_people(spark, raw, table, f"{base}/t", f"{base}/q")
    assert rows(again.collect()) == before
    only_bnz = raw.where(F.substring_index(F.trim("ipaddress"), ".", 1).isin([str(i) for i in range(190, 200)]))
    people.publish_clean_people(spark, only_bnz, table, f"{base}/t", f"{base}/q")
    after = spark.table(table)
    assert rows(after.where("network = 'others'").collect()) == rows([r for r in first if r.network == "others"])
    assert after.where("network = 'BNZ'").count() == cleansing.clean_people(only_bnz).count()
    spark.sql(f"DROP TABLE {table}")


def test_newest_versions_are_limited_before_the_shuffle(spark):
    from etlsmith.operators import keyed

    lines = read_table(spark, data_dir("sf0.001"), "profile_lines")
    history = keyed.version_history(keyed.accepted_profiles(lines), max_versions=10)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_clean_people_without_record_ids_is_deterministic(spark):
    raw = _raw(spark).drop("record_id")
    a = cleansing.clean_people(raw.repartition(5))
    b = cleansing.clean_people(raw.repartition(2, "fname"))
    assert rows(a.collect()) == rows(b.collect())


def test_filters_and_columns_reach_the_scan(spark):
    from etlsmith.plans import rules

    plan = rules.reshape_people(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "IsNotNull(fname)" in pushed and "GreaterThanOrEqual(passport_expire" in pushed
    assert "ReadSchema: struct<record_id:bigint,fname:string,lname:string,emailid:string,passport_expire" in plan
