"""Jobs over JSON person messages taken from a topic, and over the check lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlsmith.functions.times import parse_timestamp_text
from etlsmith.operators.jsonrecords import PERSON_MESSAGE_FIELDS, decode_messages, quarantine_kind
from etlsmith.session import fresh_dir, read_table

ENVELOPE = ("topic", "kafka_partition", "msg_offset")


def json_decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded person messages; corrupt payloads are written to a quarantine folder."""
    rows, quarantine = decode_messages(read_table(spark, tables_dir, "person_messages"))
    quarantine.write.mode("append").parquet(f"{fresh_dir(spark, 'json_decode')}/quarantine")
    return rows.select(*ENVELOPE, *PERSON_MESSAGE_FIELDS)


_OBJECT_SQL = "payload IS NOT NULL AND payload <> '' AND json_valid(payload) AND json_type(payload) = 'OBJECT'"

JSON_DECODE_MESSAGES_SQL = (
    "SELECT topic, kafka_partition, msg_offset, "
    + ", ".join(f"json_extract_string(payload, '$.{f}') AS {f}" for f in PERSON_MESSAGE_FIELDS)
    + " FROM person_messages WHERE " + _OBJECT_SQL
)

def quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined message payloads counted per topic and kind, to watch producer health.

    Repeated messages count each time.  Kinds: ``blank``, ``not_object``,
    ``malformed`` (see ``quarantine_kind``).
    """
    _, quarantine = decode_messages(read_table(spark, tables_dir, "person_messages"))
    return quarantine.groupBy("topic", quarantine_kind("payload").alias("kind")).agg(
        F.count(F.lit(1)).alias("messages")
    )


QUARANTINE_COUNTS_SQL = """
SELECT topic,
       CASE WHEN trim(payload, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'blank'
            WHEN NOT starts_with(trim(payload, ' ' || chr(9) || chr(10) || chr(13)), '{') THEN 'not_object'
            ELSE 'malformed' END AS kind,
       count(*) AS messages
FROM person_messages
WHERE payload IS NOT NULL AND payload <> ''
  AND NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
GROUP BY ALL
"""

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Decoded messages in the shape of raw person records, numbered in message
# order (time, topic, partition, offset) so that the earliest message of a
# person has the lowest record_id.
MESSAGE_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY msg_time, topic, kafka_partition, msg_offset) AS record_id,
       fname, lname, principal, email AS emailid, mobile,
       CASE WHEN regexp_matches(passport_make_date, '""" + _TIMESTAMP_TEXT + """')
            THEN TRY_CAST(passport_make_date AS TIMESTAMP) END AS passport_make,
       CASE WHEN regexp_matches(passport_expiry_date, '""" + _TIMESTAMP_TEXT + """')
            THEN TRY_CAST(passport_expiry_date AS TIMESTAMP) END AS passport_expire,
       ipaddress
FROM (SELECT msg_time, topic, kafka_partition, msg_offset, """ + ", ".join(
    f"json_extract_string(payload, '$.{f}') AS {f}" for f in PERSON_MESSAGE_FIELDS
) + " FROM person_messages WHERE " + _OBJECT_SQL + ")"

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def safe_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded message fields cast to numbers and timestamps, NULL where the text is bad."""
    rows, _ = decode_messages(read_table(spark, tables_dir, "person_messages"))
    mobile = F.trim(F.col("mobile"))
    return rows.select(
        *ENVELOPE,
        F.when(mobile.rlike(INTEGER_TEXT), mobile.try_cast("bigint")).alias("mobile"),
        parse_timestamp_text("passport_make_date").alias("passport_make"),
        parse_timestamp_text("passport_expiry_date").alias("passport_expiry"),
    ).distinct()


SAFE_CASTS_SQL = """
SELECT DISTINCT topic, kafka_partition, msg_offset,
  CASE WHEN regexp_matches(trim(json_extract_string(payload, '$.mobile')), '^[+-]?[0-9]+$')
       THEN TRY_CAST(trim(json_extract_string(payload, '$.mobile')) AS BIGINT) END AS mobile,
  CASE WHEN regexp_matches(json_extract_string(payload, '$.passport_make_date'), '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?$')
       THEN TRY_CAST(json_extract_string(payload, '$.passport_make_date') AS TIMESTAMP) END AS passport_make,
  CASE WHEN regexp_matches(json_extract_string(payload, '$.passport_expiry_date'), '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?$')
       THEN TRY_CAST(json_extract_string(payload, '$.passport_expiry_date') AS TIMESTAMP) END AS passport_expiry
FROM person_messages WHERE """ + _OBJECT_SQL


LOOKUP_SCHEMA = T.StructType([
    T.StructField("is_email_valid", T.BooleanType(), True),
    T.StructField("email_check", T.StringType(), True),
])


def from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a table from in-memory records, once with inferred types and once declared.

    The records are the rows of the fixed two-row check lookup.  Both builds
    must agree; the declared one is returned.
    """
    records = [(r[0], r[1]) for r in read_table(spark, tables_dir, "check_lookup").collect()]
    inferred = spark.createDataFrame(records, ["is_email_valid", "email_check"])
    declared = spark.createDataFrame(records, LOOKUP_SCHEMA)
    if inferred.dtypes != declared.dtypes:
        raise AssertionError(f"inferred types {inferred.dtypes} differ from {declared.dtypes}")
    return declared


FROM_RECORDS_SQL = "SELECT is_email_valid, email_check FROM check_lookup"
