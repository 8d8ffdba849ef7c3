"""Jobs over raw person records: cleansing, rejects, quality reports, duplicates.

The flagship job is ``clean_people``: it quarantines rows whose email fails
the batch rule, keeps one row per person, derives the published columns and
writes them to a table partitioned by ``(network, priority)``, replacing only
the partitions that receive rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.functions import times
from etlsmith.functions.emails import PREFIX_PATTERN, STRICT_PATTERN
from etlsmith.functions.network import network_label
from etlsmith.operators import cleansing, dedup, quality
from etlsmith.operators.jsonrecords import decode_messages
from etlsmith.plans.messages import MESSAGE_RECORDS_SQL
from etlsmith.session import fresh_dir, read_table, unique_name
from etlsmith.sinks import tables
from etlsmith.streaming.people import ORDER_FIELDS, as_person_records

PERSON_KEYS = ["fname", "lname", "emailid"]

# The batch email rule and the stream email rule as SQL predicates.  DuckDB
# lower-cases with simple case mapping ('İ' becomes 'i'); Spark uses the full
# Unicode mapping ('İ' becomes 'i' plus a combining dot), which the strict rule
# then rejects, so the SQL states "no non-ASCII character" explicitly.
ASCII_ONLY_SQL = "NOT regexp_matches(trim(emailid), '[^\\x00-\\x7F]')"
PREFIX_SQL = "regexp_matches(trim(emailid), '" + PREFIX_PATTERN + "')"
STRICT_SQL = "(regexp_matches(lower(trim(emailid)), '" + STRICT_PATTERN + "') AND " + ASCII_ONLY_SQL + ")"
# Full Unicode lower case of the one letter in the data whose simple and full
# mappings differ: capital I with dot above becomes 'i' and U+0307.
FULL_LOWER_SQL = "lower(replace({}, 'İ', 'i\u0307'))"


def publish_clean_people(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    location: str,
    quarantine: str,
    as_of: str | dt.date = "2024-01-01",
    run: str = "intake",
) -> DataFrame:
    """Run the cleansing pipeline on ``raw`` and publish it; returns the published table.

    Rejected rows are written, unchanged and with a reason, to the folder
    ``run`` in ``quarantine``; repeating a run replaces its rejects.  The table is declared if absent, partitioned by
    ``(network, priority)``; re-running with the same input leaves it as it
    was, and partitions that get no rows keep theirs.
    """
    cleansing.email_rejects(raw).write.mode("overwrite").parquet(f"{quarantine}/{run}")
    cleaned = cleansing.clean_people(raw, as_of)
    tables.create_table(spark, table, cleaned.schema, cleansing.PARTITION_COLUMNS, location=location)
    tables.overwrite_partitions(cleaned, table)
    return spark.table(table)


def clean_people(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01") -> DataFrame:
    """Cleanse ``person_records`` into a freshly declared partitioned table and return it."""
    run = fresh_dir(spark, "clean_people")
    raw = read_table(spark, tables_dir, "person_records")
    return publish_clean_people(
        spark, raw, unique_name("people_clean"), f"{run}/table", f"{run}/quarantine", as_of
    )


CLEAN_PEOPLE_SQL = """
WITH trimmed AS (
  SELECT record_id, trim(fname) AS fname, trim(lname) AS lname, trim(emailid) AS emailid,
         trim(mobile) AS mobile, passport_make, passport_expire, trim(ipaddress) AS ipaddress
  FROM person_records
), kept AS (
  SELECT * FROM trimmed WHERE regexp_matches(emailid, '""" + PREFIX_PATTERN + """')
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fname, lname, emailid ORDER BY record_id) AS rn FROM kept
  ) WHERE rn = 1
), scored AS (
  SELECT *, round(datediff('day', DATE '2024-01-01', CAST(passport_expire AS DATE)) / 365.0::DOUBLE, 2) AS years_left,
         split_part(ipaddress, '.', 1) AS octet
  FROM firsts
)
SELECT fname, lname,
       """ + FULL_LOWER_SQL.format("substring(fname, 1, 3)") + " || " + FULL_LOWER_SQL.format("lname") + """ || '@HADOOP.COM' AS principal,
       emailid, substring(mobile, 1, 10) AS mobile,
       strftime(passport_make, '%Y-%m-%d %H:%M:%S') AS passport_make,
       strftime(passport_expire, '%Y-%m-%d %H:%M:%S') AS passport_expire,
       ipaddress, years_left,
       CASE WHEN regexp_full_match(octet, '[0-9]+') AND TRY_CAST(octet AS INTEGER) BETWEEN 190 AND 199
            THEN 'BNZ' ELSE 'others' END AS network,
       CASE WHEN years_left < 3 THEN 'CRITICAL' ELSE 'LOW' END AS priority
FROM scored
"""


def people_by_priority(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01") -> DataFrame:
    """Cleansed people counted per ``(network, priority)``; at most four rows."""
    cleaned = cleansing.clean_people(read_table(spark, tables_dir, "person_records"), as_of)
    return cleaned.groupBy("network", "priority").agg(F.count(F.lit(1)).alias("people"))


PEOPLE_BY_PRIORITY_SQL = (
    "SELECT network, priority, count(*) AS people FROM (" + CLEAN_PEOPLE_SQL + ") GROUP BY network, priority"
)


def priority_changes(
    spark: SparkSession, tables_dir: str, before: str = "2024-01-01", after: str = "2025-01-01"
) -> DataFrame:
    """Cleansed persons whose priority differs between two as-of dates, to plan passport renewals.

    The deduplication does not depend on the as-of date, so the records are
    cleansed once and scored at both dates side by side; no join is needed.
    """
    kept = dedup.deduplicate(cleansing.accepted_rows(read_table(spark, tables_dir, "person_records")),
                             PERSON_KEYS, ["record_id"])
    years_before = times.years_until("passport_expire", before)
    years_after = times.years_until("passport_expire", after)
    scored = kept.select(
        *PERSON_KEYS,
        network_label("ipaddress").alias("network"),
        years_before.alias("years_left_before"),
        years_after.alias("years_left_after"),
        times.expiry_priority(years_before).alias("priority_before"),
        times.expiry_priority(years_after).alias("priority_after"),
    )
    return scored.where(F.col("priority_before") != F.col("priority_after"))


PRIORITY_CHANGES_SQL = """
WITH trimmed AS (
  SELECT record_id, trim(fname) AS fname, trim(lname) AS lname, trim(emailid) AS emailid,
         passport_expire, trim(ipaddress) AS ipaddress
  FROM person_records
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fname, lname, emailid ORDER BY record_id) AS rn
    FROM trimmed WHERE regexp_matches(emailid, '""" + PREFIX_PATTERN + """')
  ) WHERE rn = 1
), scored AS (
  SELECT fname, lname, emailid,
         CASE WHEN regexp_full_match(split_part(ipaddress, '.', 1), '[0-9]+')
               AND TRY_CAST(split_part(ipaddress, '.', 1) AS INTEGER) BETWEEN 190 AND 199
              THEN 'BNZ' ELSE 'others' END AS network,
         round(datediff('day', DATE '2024-01-01', CAST(passport_expire AS DATE)) / 365.0::DOUBLE, 2) AS years_left_before,
         round(datediff('day', DATE '2025-01-01', CAST(passport_expire AS DATE)) / 365.0::DOUBLE, 2) AS years_left_after
  FROM firsts
)
SELECT *, CASE WHEN years_left_before < 3 THEN 'CRITICAL' ELSE 'LOW' END AS priority_before,
          CASE WHEN years_left_after < 3 THEN 'CRITICAL' ELSE 'LOW' END AS priority_after
FROM scored
WHERE (CASE WHEN years_left_before < 3 THEN 'CRITICAL' ELSE 'LOW' END)
   <> (CASE WHEN years_left_after < 3 THEN 'CRITICAL' ELSE 'LOW' END)
"""


def reconcile_batch_and_stream(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01") -> DataFrame:
    """Compare people cleansed from intake files with the same rules applied to the message topic.

    Both sides are cleansed (the topic side keeps each person's earliest
    message) and joined on the person key, which is unique on each side, so
    the join has no hot keys.  One row per status with its person count:
    ``same``, ``different`` (any published column differs), ``batch_only``
    and ``stream_only``.
    """
    batch = cleansing.clean_people(read_table(spark, tables_dir, "person_records"), as_of)
    rows, _ = decode_messages(read_table(spark, tables_dir, "person_messages"))
    stream = cleansing.clean_people(as_person_records(rows), as_of, order_by=ORDER_FIELDS)
    values = [c for c in cleansing.CLEAN_COLUMNS if c not in PERSON_KEYS]
    left = batch.select(*PERSON_KEYS, F.lit(True).alias("_in_batch"), *[F.col(c).alias(f"b_{c}") for c in values])
    right = stream.select(*[F.col(k).alias(f"s_{k}") for k in PERSON_KEYS], F.lit(True).alias("_in_stream"),
                          *[F.col(c).alias(f"s_{c}") for c in values])
    joined = left.join(right, [left[k].eqNullSafe(right[f"s_{k}"]) for k in PERSON_KEYS], "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}"))
    status = (
        F.when(F.col("_in_stream").isNull(), F.lit("batch_only"))
        .when(F.col("_in_batch").isNull(), F.lit("stream_only"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("people"))


def _reconcile_sql() -> str:
    body = CLEAN_PEOPLE_SQL.strip()[len("WITH"):]
    stream = "WITH person_records AS (" + MESSAGE_RECORDS_SQL + ")," + body
    values = [c for c in cleansing.CLEAN_COLUMNS if c not in PERSON_KEYS]
    on = " AND ".join(f"b.{k} IS NOT DISTINCT FROM s.{k}" for k in PERSON_KEYS)
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in values)
    return f"""
SELECT CASE WHEN s.emailid IS NULL THEN 'batch_only' WHEN b.emailid IS NULL THEN 'stream_only'
            WHEN {same} THEN 'same' ELSE 'different' END AS status,
       count(*) AS people
FROM ({CLEAN_PEOPLE_SQL}) b FULL OUTER JOIN ({stream}) s ON {on}
GROUP BY 1
"""


RECONCILE_BATCH_AND_STREAM_SQL = _reconcile_sql()


def clean_people_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, unchanged, that cleansing rejects for a missing or badly formed email."""
    return cleansing.email_rejects(read_table(spark, tables_dir, "person_records"))


CLEAN_PEOPLE_REJECTS_SQL = """
SELECT *, CASE WHEN emailid IS NULL THEN 'missing' ELSE 'pattern' END AS reason
FROM person_records
WHERE emailid IS NULL OR NOT """ + PREFIX_SQL


def clean_people_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality report of a cleansing run over ``person_records``."""
    return quality.run_report(read_table(spark, tables_dir, "person_records"))


_SYMBOL_BAD_SQL = "(emailid LIKE '%@@%' OR emailid LIKE '%#%' OR (emailid IS NOT NULL AND NOT emailid LIKE '%@%'))"

CLEAN_PEOPLE_QUALITY_SQL = """
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE length(mobile) > 10) AS long_phones,
       count(*) FILTER (WHERE """ + _SYMBOL_BAD_SQL + """) AS symbol_bad_emails,
       count(*) FILTER (WHERE """ + PREFIX_SQL + """) AS accepted_rows,
       count(DISTINCT CASE WHEN """ + PREFIX_SQL + """ THEN (trim(fname), trim(lname), trim(emailid)) END)
         AS distinct_people
FROM person_records
"""


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report per intake file, with ids repeated inside the file."""
    return quality.report_by_file(read_table(spark, tables_dir, "person_records"))


QUALITY_BY_SOURCE_FILE_SQL = """
WITH counts AS (
  SELECT source_file, count(*) AS input_rows,
         count(*) FILTER (WHERE length(mobile) > 10) AS long_phones,
         count(*) FILTER (WHERE """ + PREFIX_SQL + """) AS accepted_rows,
         count(DISTINCT CASE WHEN """ + PREFIX_SQL + """ THEN (trim(fname), trim(lname), trim(emailid)) END)
           AS distinct_people
  FROM person_records GROUP BY source_file
), repeated AS (
  SELECT source_file, count(*) AS repeated_ids FROM (
    SELECT source_file, record_id FROM person_records GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY source_file
)
SELECT c.*, coalesce(r.repeated_ids, 0) AS repeated_ids
FROM counts c LEFT JOIN repeated r USING (source_file)
"""


def deduplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per exact ``(fname, lname, emailid)``: the lowest ``record_id``."""
    raw = read_table(spark, tables_dir, "person_records")
    return dedup.deduplicate(raw, PERSON_KEYS, ["record_id"])


DEDUPLICATE_PEOPLE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fname, lname, emailid ORDER BY record_id) AS rn
  FROM person_records
) WHERE rn = 1
"""


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person keys found on more than one raw row, with row and distinct id counts."""
    raw = read_table(spark, tables_dir, "person_records")
    return dedup.duplicate_groups(raw, PERSON_KEYS, "record_id")


DUPLICATE_GROUPS_SQL = """
SELECT fname, lname, emailid, count(*) AS rows, count(DISTINCT record_id) AS distinct_ids
FROM person_records GROUP BY fname, lname, emailid HAVING count(*) > 1
"""


def top_duplicate_groups(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most repeated person keys, largest first, with their rank."""
    return dedup.top_groups(read_table(spark, tables_dir, "person_records"), PERSON_KEYS, n)


TOP_DUPLICATE_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, fname NULLS FIRST, lname NULLS FIRST, emailid NULLS FIRST) AS INTEGER)
         AS rank, fname, lname, emailid, rows
FROM (SELECT fname, lname, emailid, count(*) AS rows FROM person_records GROUP BY ALL)
ORDER BY rows DESC, fname NULLS FIRST, lname NULLS FIRST, emailid NULLS FIRST
LIMIT 20
"""


def distinct_person_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct person keys (with and without NULL fields) and distinct ids."""
    return quality.distinct_keys(read_table(spark, tables_dir, "person_records"))


DISTINCT_PERSON_KEYS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT fname, lname, emailid FROM person_records)) AS all_keys,
       (SELECT count(*) FROM (SELECT DISTINCT fname, lname, emailid FROM person_records
                              WHERE fname IS NOT NULL AND lname IS NOT NULL AND emailid IS NOT NULL)) AS complete_keys,
       (SELECT count(DISTINCT record_id) FROM person_records) AS distinct_ids
"""


def approx_distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct person keys, with the exact row count."""
    return quality.approx_distinct_keys(read_table(spark, tables_dir, "person_records"))


def phone_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per phone status."""
    return quality.phone_status_counts(read_table(spark, tables_dir, "person_records"))


PHONE_STATUS_COUNTS_SQL = """
SELECT CASE WHEN length(mobile) <= 10 THEN 'valid' ELSE 'invalid' END AS mobile_status, count(*) AS rows
FROM person_records GROUP BY 1
"""


def email_domain_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per email domain: rows and rows passing the batch and stream rules."""
    return quality.email_domain_quality(read_table(spark, tables_dir, "person_records"))


EMAIL_DOMAIN_QUALITY_SQL = """
SELECT CASE WHEN trim(emailid) LIKE '%@%' THEN lower(trim(regexp_extract(trim(emailid), '[^@]*$'))) END AS domain,
       count(*) AS rows,
       count(*) FILTER (WHERE """ + PREFIX_SQL + """) AS prefix_ok,
       count(*) FILTER (WHERE """ + STRICT_SQL + """) AS strict_ok
FROM person_records GROUP BY 1
"""


def email_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct emails counted by the verdicts of the three email rules."""
    return quality.email_rule_verdicts(read_table(spark, tables_dir, "person_records"))


EMAIL_RULE_DISAGREEMENTS_SQL = """
SELECT NOT (emailid LIKE '%@@%' OR emailid LIKE '%#%' OR NOT emailid LIKE '%@%') AS symbols_ok,
       regexp_matches(emailid, '""" + PREFIX_PATTERN + """') AS prefix_ok,
       (regexp_matches(lower(emailid), '""" + STRICT_PATTERN + """')
        AND NOT regexp_matches(emailid, '[^\\x00-\\x7F]')) AS strict_ok,
       count(*) AS emails
FROM (SELECT DISTINCT emailid FROM person_records WHERE emailid IS NOT NULL)
GROUP BY ALL
"""


def sql_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the raw records as a view and count rows and distinct emails per file in SQL."""
    view = unique_name("person_records")
    read_table(spark, tables_dir, "person_records").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT source_file, count(*) AS rows, count(DISTINCT emailid) AS emails "
        f"FROM `{view}` GROUP BY source_file"
    )


SQL_VIEW_QUERY_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT emailid) AS emails FROM person_records GROUP BY source_file
"""
