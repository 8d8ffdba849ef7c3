"""Each job compared with the SQL beside it, on the small tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from etlsmith.plans import audits, landing, messages, people, profiles, readings, rules, storage, timekeeping
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (people.clean_people, people.CLEAN_PEOPLE_SQL),
    (people.people_by_priority, people.PEOPLE_BY_PRIORITY_SQL),
    (people.priority_changes, people.PRIORITY_CHANGES_SQL),
    (people.reconcile_batch_and_stream, people.RECONCILE_BATCH_AND_STREAM_SQL),
    (people.clean_people_rejects, people.CLEAN_PEOPLE_REJECTS_SQL),
    (people.clean_people_quality, people.CLEAN_PEOPLE_QUALITY_SQL),
    (people.quality_by_source_file, people.QUALITY_BY_SOURCE_FILE_SQL),
    (people.deduplicate_people, people.DEDUPLICATE_PEOPLE_SQL),
    (people.duplicate_groups, people.DUPLICATE_GROUPS_SQL),
    (people.top_duplicate_groups, people.TOP_DUPLICATE_GROUPS_SQL),
    (people.distinct_person_keys, people.DISTINCT_PERSON_KEYS_SQL),
    (people.phone_status_counts, people.PHONE_STATUS_COUNTS_SQL),
    (people.email_domain_quality, people.EMAIL_DOMAIN_QUALITY_SQL),
    (people.email_rule_disagreements, people.EMAIL_RULE_DISAGREEMENTS_SQL),
    (people.sql_view_query, people.SQL_VIEW_QUERY_SQL),
    (rules.years_until, rules.YEARS_UNTIL_SQL),
    (rules.expiry_priority, rules.EXPIRY_PRIORITY_SQL),
    (rules.phone_status, rules.PHONE_STATUS_SQL),
    (rules.phone_repair, rules.PHONE_REPAIR_SQL),
    (rules.network_label, rules.NETWORK_LABEL_SQL),
    (rules.email_symbols, rules.EMAIL_SYMBOLS_SQL),
    (rules.email_prefix, rules.EMAIL_PREFIX_SQL),
    (rules.email_strict, rules.EMAIL_STRICT_SQL),
    (rules.principal_names, rules.PRINCIPAL_NAMES_SQL),
    (rules.normalize_seconds, rules.NORMALIZE_SECONDS_SQL),
    (rules.tidy_strings, rules.TIDY_STRINGS_SQL),
    (rules.reshape_people, rules.RESHAPE_PEOPLE_SQL),
    (timekeeping.date_parts, timekeeping.DATE_PARTS_SQL),
    (timekeeping.date_arithmetic, timekeeping.DATE_ARITHMETIC_SQL),
    (timekeeping.epoch_roundtrip, timekeeping.EPOCH_ROUNDTRIP_SQL),
    (timekeeping.wall_time_to_utc, timekeeping.WALL_TIME_TO_UTC_SQL),
    (timekeeping.parse_timing_seconds, timekeeping.PARSE_TIMING_SECONDS_SQL),
    (timekeeping.parse_timing_fraction, timekeeping.PARSE_TIMING_FRACTION_SQL),
    (readings.celsius_to_fahrenheit_job, readings.CELSIUS_TO_FAHRENHEIT_SQL),
    (readings.fahrenheit_sql_function, readings.FAHRENHEIT_SQL_FUNCTION_SQL),
    (readings.fill_missing, readings.FILL_MISSING_SQL),
    (readings.missing_value_report, readings.MISSING_VALUE_REPORT_SQL),
    (readings.ctas_table, readings.CTAS_TABLE_SQL),
    (readings.insert_append, readings.INSERT_APPEND_SQL),
    (readings.save_modes, readings.SAVE_MODES_SQL),
    (storage.parquet_roundtrip, storage.PARQUET_ROUNDTRIP_SQL),
    (storage.orc_roundtrip, storage.ORC_ROUNDTRIP_SQL),
    (storage.csv_writer_options, storage.CSV_WRITER_OPTIONS_SQL),
    (storage.partitioned_files_by_age, storage.PARTITIONED_FILES_BY_AGE_SQL),
    (storage.managed_table_reload, storage.MANAGED_TABLE_RELOAD_SQL),
    (storage.dynamic_partition_overwrite, storage.DYNAMIC_PARTITION_OVERWRITE_SQL),
    (storage.static_partition_overwrite, storage.STATIC_PARTITION_OVERWRITE_SQL),
    (storage.recover_partitions, storage.RECOVER_PARTITIONS_SQL),
    (storage.load_partition, storage.LOAD_PARTITION_SQL),
    (storage.read_table_partition, storage.READ_TABLE_PARTITION_SQL),
    (messages.json_decode_messages, messages.JSON_DECODE_MESSAGES_SQL),
    (messages.safe_casts, messages.SAFE_CASTS_SQL),
    (messages.from_records, messages.FROM_RECORDS_SQL),
    (messages.quarantine_counts, messages.QUARANTINE_COUNTS_SQL),
    (profiles.parse_profile_lines, profiles.PARSE_PROFILE_LINES_SQL),
    (profiles.profile_line_rejects, profiles.PROFILE_LINE_REJECTS_SQL),
    (profiles.keyed_history_profiles, profiles.KEYED_HISTORY_PROFILES_SQL),
    (profiles.keyed_cells_profiles, profiles.KEYED_CELLS_PROFILES_SQL),
    (profiles.keyed_value_as_of, profiles.KEYED_VALUE_AS_OF_SQL),
    (landing.remove_header_lines, landing.REMOVE_HEADER_LINES_SQL),
    (audits.people_changes_between_runs, audits.PEOPLE_CHANGES_SQL),
    (audits.replace_placeholders, audits.REPLACE_PLACEHOLDERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(scale)


FORBIDDEN_IN_PLANS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, con, job, sql):
    df = job(spark, data_dir(scale))
    assert_same(df, con, sql)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [name for name in FORBIDDEN_IN_PLANS if name in plan]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_does_not_depend_on_session_zone(spark, job, sql):
    con = duck("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, data_dir("sf0.001"))
        assert_same(df, con, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
