"""The person message stream: validate, enrich, label, publish, and cleanse with state.

``validate_people`` and the joins are stateless, so they serve batch frames
too; a stream and a batch over the same messages give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.functions.emails import strict_ok
from etlsmith.functions.times import parse_timestamp_text
from etlsmith.operators import cleansing
from etlsmith.operators.jsonrecords import decode_messages, encode_json
from etlsmith.session import full_uri
from etlsmith.sinks.snapshots import NONE, merge_due, newest_snapshot

VALIDATED_COLUMNS = ("fname", "lname", "email", "mobile", "passport_expiry_year", "is_email_valid")
ENRICHED_COLUMNS = ("is_email_valid", "fname", "lname", "email", "mobile", "passport_expiry_year", "email_check")
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def validate_people(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode person messages and flag emails by the strict rule; returns ``(rows, quarantine)``.

    Invalid emails stay, flagged false.  ``mobile`` is the whole-integer
    text as a long, else NULL; ``passport_expiry_year`` is the year of a
    readable expiry timestamp, else NULL.
    """
    rows, quarantine = decode_messages(messages)
    return validate_decoded(rows), quarantine


def validate_decoded(rows: DataFrame) -> DataFrame:
    """``validate_people`` on message rows already decoded into the person fields."""
    mobile = F.col("mobile")
    return rows.select(
        "fname",
        "lname",
        "email",
        F.when(mobile.rlike(INTEGER_TEXT), mobile.try_cast("bigint")).alias("mobile"),
        F.year(parse_timestamp_text("passport_expiry_date")).alias("passport_expiry_year"),
        strict_ok("email").alias("is_email_valid"),
    )


def _join_lookup(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    # The lookup holds one row per flag value; once its size is checked it is
    # broadcast, so the message side is joined where it is, with no shuffle.
    small = lookup.select("is_email_valid", "email_check")
    return validated.join(small, "is_email_valid", "inner").select(*ENRICHED_COLUMNS)


def enrich_people(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep messages with a valid email, joined to the lookup's ``true`` row (``pass``)."""
    return _join_lookup(validated, lookup.where(F.col("is_email_valid")))


def label_people(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Label every message ``pass`` or ``fail`` by joining its flag to both lookup rows.

    A NULL flag matches neither row and drops out.
    """
    return _join_lookup(validated, lookup)


def json_values(df: DataFrame) -> DataFrame:
    """One ``value`` per row: a JSON object of the row's non-NULL columns in column order."""
    return df.select(encode_json(df))


# Cleansing a stream with deduplication state.

ORDER_FIELDS = ("msg_time", "topic", "kafka_partition", "msg_offset")
RAW_FIELDS = ("fname", "lname", "principal", "emailid", "mobile", "passport_make", "passport_expire", "ipaddress")


def as_person_records(rows: DataFrame) -> DataFrame:
    """Decoded message rows in the shape of raw person records, plus the message order fields."""
    return rows.select(
        *ORDER_FIELDS,
        "fname",
        "lname",
        "principal",
        F.col("email").alias("emailid"),
        "mobile",
        parse_timestamp_text("passport_make_date").alias("passport_make"),
        parse_timestamp_text("passport_expiry_date").alias("passport_expire"),
        "ipaddress",
    )


def earliest_per_person(records: DataFrame) -> DataFrame:
    """Accepted rows reduced to the earliest message per ``(fname, lname, emailid)``.

    On a stream this is a stateful aggregation: the state store keeps the
    earliest message per person across batches, and in update mode each
    batch emits only the persons it changed.  A message arriving late with
    an earlier time replaces the earlier pick.
    """
    accepted = cleansing.accepted_rows(records)
    values = [c for c in RAW_FIELDS if c not in cleansing.PERSON_KEYS]
    first = F.min(F.struct(*[F.col(c) for c in ORDER_FIELDS], *[F.col(c) for c in values]))
    return accepted.groupBy(*cleansing.PERSON_KEYS).agg(first.alias("first"))


def flatten_earliest(df: DataFrame) -> DataFrame:
    return df.select(*cleansing.PERSON_KEYS, "first.*")


def publish_changes(
    spark: SparkSession, changed: DataFrame, batch_id: int, work: str, table: str,
    as_of: str | dt.date = "2024-01-01", merge_every: int = 50,
) -> None:
    """Publish one batch of changed persons to the cleansed table.

    ``changed`` holds, for each person the batch touched, the earliest message so far
    (flattened).  Only these persons are written, to ``work/changes/batch_id=N``, where
    readers of ``table`` find them at once.  Every ``merge_every`` batches, the changes
    since the last snapshot are merged into a new one under ``work/snapshots``,
    partitioned by network and priority.  ``table`` is a view that is replaced in one
    step, so it can be read at any time.  A replayed batch writes the same changes again.
    """
    work = full_uri(spark, work).rstrip("/")
    changes, merged = f"{work}/changes", f"{work}/snapshots"
    cleansing.derive_published(changed, as_of).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")
    current = lambda: spark.sql(published_sql(changes, merged, newest_snapshot(spark, merged)))
    write = lambda path: current().write.mode("overwrite").partitionBy(*cleansing.PARTITION_COLUMNS).parquet(path)
    if merge_due(spark, merged, batch_id, merge_every, write) or not spark.catalog.tableExists(table):
        spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS {published_sql(changes, merged, newest_snapshot(spark, merged))}")


def published_sql(changes: str, merged: str, upto: int) -> str:
    """Every person's latest row: from the changes after batch ``upto``, or else from its snapshot.

    The changes are few, so the snapshot is filtered where it lies.
    """
    keys = ", ".join(cleansing.PERSON_KEYS)
    others = ", ".join(c for c in cleansing.CLEAN_COLUMNS if c not in cleansing.PERSON_KEYS)
    columns = ", ".join(cleansing.CLEAN_COLUMNS)
    latest = f"""
        SELECT {columns} FROM (
          SELECT {keys}, last.* FROM (
            SELECT {keys}, max(struct(batch_id, {others})) AS last FROM parquet.`{changes}` WHERE batch_id > {upto} GROUP BY {keys}))"""
    if upto == NONE:
        return latest
    same = " AND ".join(f"s.{k} <=> c.{k}" for k in cleansing.PERSON_KEYS)
    return f"""
        WITH latest AS ({latest})
        SELECT {columns} FROM parquet.`{merged}/upto={upto}` s LEFT ANTI JOIN latest c ON {same}
        UNION ALL SELECT {columns} FROM latest"""
