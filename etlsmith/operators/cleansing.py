"""The batch cleansing pipeline for person records.

``clean_people`` strips spaces, drops rows whose email fails the batch rule,
keeps one row per person, and derives the published columns: principal,
repaired mobile, normalized passport times, years left, network and
priority.  Every step is a Spark expression; the only shuffle is the
deduplication, which reduces hot keys on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlsmith.functions.emails import prefix_ok
from etlsmith.functions.names import make_principal
from etlsmith.functions.network import network_label
from etlsmith.functions.phones import repair_phone
from etlsmith.functions.times import expiry_priority, normalize_seconds, years_until
from etlsmith.operators.dedup import deduplicate

PERSON_KEYS = ("fname", "lname", "emailid")

CLEAN_COLUMNS = (
    "fname", "lname", "principal", "emailid", "mobile", "passport_make",
    "passport_expire", "ipaddress", "years_left", "network", "priority",
)
PARTITION_COLUMNS = ("network", "priority")


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces from every string column, in place."""
    return df.select(*[
        F.trim(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in df.schema.fields
    ])


def email_rejects(raw: DataFrame, email_col: str = "emailid") -> DataFrame:
    """Input rows, unchanged, whose trimmed email fails the batch rule, with a ``reason``.

    ``reason`` is ``'missing'`` for a NULL email and ``'pattern'`` otherwise.
    """
    passed = F.coalesce(prefix_ok(F.trim(F.col(email_col))), F.lit(False))
    return raw.where(~passed).withColumn(
        "reason", F.when(F.col(email_col).isNull(), F.lit("missing")).otherwise(F.lit("pattern"))
    )


def accepted_rows(raw: DataFrame, email_col: str = "emailid") -> DataFrame:
    """Trimmed rows whose email passes the batch rule."""
    trimmed = trim_strings(raw)
    return trimmed.where(F.coalesce(prefix_ok(F.col(email_col)), F.lit(False)))


def derive_published(
    df: DataFrame,
    as_of: str | dt.date = "2024-01-01",
    realm: str = "HADOOP.COM",
    threshold: float = 3,
    max_phone: int = 10,
) -> DataFrame:
    """The published columns of a cleansed person row, in table order."""
    years = years_until("passport_expire", as_of)
    return df.select(
        "fname",
        "lname",
        make_principal("fname", "lname", realm).alias("principal"),
        "emailid",
        repair_phone(F.col("mobile").cast("string"), max_phone, "left").alias("mobile"),
        normalize_seconds("passport_make").alias("passport_make"),
        normalize_seconds("passport_expire").alias("passport_expire"),
        "ipaddress",
        years.alias("years_left"),
        network_label("ipaddress").alias("network"),
        expiry_priority(years, threshold).alias("priority"),
    )


def clean_people(
    raw: DataFrame,
    as_of: str | dt.date = "2024-01-01",
    realm: str = "HADOOP.COM",
    threshold: float = 3,
    max_phone: int = 10,
    order_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """Cleanse raw person rows into one published row per ``(fname, lname, emailid)``.

    The surviving duplicate is the first by ``order_by``: by default the
    lowest ``record_id``, or, without that column, the first by all other
    columns.  Either way the result does not depend on partitioning.
    """
    if order_by is None:
        others = [c for c in raw.columns if c not in PERSON_KEYS]
        order_by = ("record_id",) if "record_id" in raw.columns else tuple(others)
    kept = deduplicate(accepted_rows(raw), PERSON_KEYS, order_by)
    return derive_published(kept, as_of, realm, threshold, max_phone)
