"""Data quality reports over raw person records.

Each report is one aggregation pass (or a few, where distinct counts over
different keys are needed) with no data brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlsmith.functions.emails import email_domain, prefix_ok, strict_ok, symbols_ok
from etlsmith.functions.phones import phone_status

PERSON_KEYS = ("fname", "lname", "emailid")


def _long_phone(c: str = "mobile", max_len: int = 10) -> Column:
    return F.length(F.col(c)) > max_len


def _symbol_bad(c: str = "emailid") -> Column:
    return F.coalesce(~symbols_ok(c), F.lit(False))


def _accepted(c: str = "emailid") -> Column:
    return F.coalesce(prefix_ok(F.trim(F.col(c))), F.lit(False))


def _trimmed_key(keys: Sequence[str] = PERSON_KEYS) -> Column:
    # A struct is never NULL itself, so keys with NULL fields are counted too.
    return F.struct(*[F.trim(F.col(k)).alias(k) for k in keys])


def run_report(df: DataFrame) -> DataFrame:
    """One row: input rows, long phones, symbol-rule bad emails, accepted rows, distinct people.

    Accepted means the trimmed email passes the batch (prefix) rule; distinct
    people counts trimmed ``(fname, lname, emailid)`` among accepted rows.
    """
    return df.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(_long_phone()).alias("long_phones"),
        F.count_if(_symbol_bad()).alias("symbol_bad_emails"),
        F.count_if(_accepted()).alias("accepted_rows"),
        F.count_distinct(F.when(_accepted(), _trimmed_key())).alias("distinct_people"),
    )


def report_by_file(df: DataFrame, file_col: str = "source_file", id_col: str = "record_id") -> DataFrame:
    """The run report per intake file, plus ``repeated_ids``: ids found more than once in the file."""
    counts = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(_long_phone()).alias("long_phones"),
        F.count_if(_accepted()).alias("accepted_rows"),
        F.count_distinct(F.when(_accepted(), _trimmed_key())).alias("distinct_people"),
    )
    repeated = (
        df.groupBy(file_col, id_col).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy(file_col).agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    return (
        counts.join(repeated, on=file_col, how="left")
        .select(
            file_col, "input_rows", "long_phones", "accepted_rows", "distinct_people",
            F.coalesce(F.col("repeated_ids"), F.lit(0)).cast("bigint").alias("repeated_ids"),
        )
    )


def distinct_keys(df: DataFrame, keys: Sequence[str] = PERSON_KEYS, id_col: str = "record_id") -> DataFrame:
    """One row: distinct key tuples (NULL fields counted), complete tuples only, and distinct ids.

    Each distinct count is its own grouping, so Spark shuffles distinct keys
    only; the two one-row results are merged by a union and a final aggregate.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    key_counts = (
        df.select(*keys).distinct()
        .agg(F.count(F.lit(1)).alias("all_keys"), F.count_if(complete).alias("complete_keys"))
        .select("all_keys", "complete_keys", F.lit(None).cast("bigint").alias("distinct_ids"))
    )
    id_counts = (
        df.select(id_col).distinct()
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
        .select(
            F.lit(None).cast("bigint").alias("all_keys"),
            F.lit(None).cast("bigint").alias("complete_keys"),
            "distinct_ids",
        )
    )
    return key_counts.unionByName(id_counts).agg(
        *[F.max(c).alias(c) for c in ("all_keys", "complete_keys", "distinct_ids")]
    )


def approx_distinct_keys(df: DataFrame, keys: Sequence[str] = PERSON_KEYS, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct key tuples and the exact row count.

    Each field is paired with its NULL flag before hashing, so ``(a, NULL, b)``
    and ``(a, b, NULL)`` stay different values.  ``rsd=0.01`` keeps the
    estimate within 5% far more often than 95% of runs; the sketch is merged
    across tasks, so partitioning does not matter.
    """
    tagged = F.struct(*[F.struct(F.col(k).isNull(), F.col(k)) for k in keys])
    return df.agg(
        F.approx_count_distinct(tagged, rsd).cast("bigint").alias("approx_people"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def phone_status_counts(df: DataFrame, c: str = "mobile", max_len: int = 10) -> DataFrame:
    """Rows per phone status."""
    return df.groupBy(phone_status(c, max_len).alias("mobile_status")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def email_domain_quality(df: DataFrame, c: str = "emailid") -> DataFrame:
    """Per lower-cased email domain: rows, and rows passing the prefix and strict rules."""
    trimmed = F.trim(F.col(c))
    return df.groupBy(email_domain(c).alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(prefix_ok(trimmed), F.lit(False))).alias("prefix_ok"),
        F.count_if(F.coalesce(strict_ok(trimmed), F.lit(False))).alias("strict_ok"),
    )


def email_rule_verdicts(df: DataFrame, c: str = "emailid") -> DataFrame:
    """Distinct non-NULL emails counted by the verdicts of the three rules."""
    emails = df.select(F.col(c).alias("email")).where(F.col("email").isNotNull()).distinct()
    return emails.groupBy(
        symbols_ok("email").alias("symbols_ok"),
        prefix_ok("email").alias("prefix_ok"),
        strict_ok("email").alias("strict_ok"),
    ).agg(F.count(F.lit(1)).alias("emails"))


def missing_value_report(df: DataFrame) -> DataFrame:
    """One row per column: NULL count, and NaN count for float and double columns (else 0).

    A single aggregate pass computes every count; ``stack`` then turns the one
    wide row into one row per column.
    """
    aggs, names = [], []
    for field in df.schema.fields:
        name = field.name
        is_float = field.dataType.typeName() in ("double", "float")
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(
            (F.count_if(F.isnan(F.col(name))) if is_float else F.lit(0).cast("bigint"))
            .alias(f"{name}__nans")
        )
        names.append(name)
    wide = df.agg(*aggs)
    stack_args = ", ".join(f"'{n}', `{n}__nulls`, `{n}__nans`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack_args}) AS (column_name, nulls, nans)")
