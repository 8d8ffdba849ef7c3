"""Audits of published people and repairs of raw ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.plans.people import CLEAN_PEOPLE_SQL, PERSON_KEYS, publish_clean_people
from etlsmith.session import fresh_dir, read_table, unique_name

PLACEHOLDERS = {"N/A": None, "unknown": None, "": None}


def published_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Persons that are new, gone, or in another network or priority in ``later``.

    Persons match on first name, last name and email, null equal to null.
    """
    side = lambda df, name: df.select(*PERSON_KEYS, F.struct("network", "priority").alias(name))
    both = side(earlier, "old").unionByName(side(later, "new"), allowMissingColumns=True)
    seen = both.groupBy(*PERSON_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(~F.col("old").eqNullSafe(F.col("new")), "moved")
    columns = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("old", "new") for c in ("network", "priority")]
    return seen.select(*PERSON_KEYS, change.alias("change"), *columns).where("change IS NOT NULL")


def people_changes_between_runs(
    spark: SparkSession, tables_dir: str, cut: str = "intake/2024/01/16/", as_of: str = "2024-01-01"
) -> DataFrame:
    """Publish intake before ``cut`` and intake from ``cut`` on as two runs, and list what changed between them."""
    raw = read_table(spark, tables_dir, "person_records")
    folder = fresh_dir(spark, "people_changes")
    earlier, later = (
        publish_clean_people(spark, part, unique_name(f"people_{run}"), f"{folder}/{run}", f"{folder}/quarantine", as_of, run)
        for run, part in (("earlier", raw.where(F.col("source_file") < cut)), ("later", raw.where(F.col("source_file") >= cut)))
    )
    return published_changes(earlier, later)


def _run_sql(condition: str) -> str:
    return CLEAN_PEOPLE_SQL.replace("FROM person_records", f"FROM (SELECT * FROM person_records WHERE source_file {condition} 'intake/2024/01/16/')")


PEOPLE_CHANGES_SQL = f"""
SELECT coalesce(o.fname, n.fname) AS fname, coalesce(o.lname, n.lname) AS lname, coalesce(o.emailid, n.emailid) AS emailid,
       CASE WHEN o.network IS NULL THEN 'new' WHEN n.network IS NULL THEN 'gone' ELSE 'moved' END AS change,
       o.network AS old_network, o.priority AS old_priority, n.network AS new_network, n.priority AS new_priority
FROM ({_run_sql('<')}) o FULL JOIN ({_run_sql('>=')}) n
  ON o.fname IS NOT DISTINCT FROM n.fname AND o.lname IS NOT DISTINCT FROM n.lname AND o.emailid IS NOT DISTINCT FROM n.emailid
WHERE o.network IS DISTINCT FROM n.network OR o.priority IS DISTINCT FROM n.priority
"""


def replace_values(df: DataFrame, values: Mapping[str, str | None], columns: Sequence[str] | None = None) -> DataFrame:
    """Replace whole values of text columns (all by default), each at most once, so a map may swap two."""
    columns = [c for c, kind in df.dtypes if kind == "string"] if columns is None else list(columns)
    return df.replace(dict(values), subset=columns) if values and columns else df


def replace_placeholders(
    spark: SparkSession, tables_dir: str, values: Mapping[str, str | None] = PLACEHOLDERS, columns: Sequence[str] | None = None
) -> DataFrame:
    """Raw person records with placeholder texts turned into nulls."""
    return replace_values(read_table(spark, tables_dir, "person_records"), values, columns)


REPLACE_PLACEHOLDERS_SQL = """
SELECT * REPLACE (
    CASE WHEN fname NOT IN ('N/A', 'unknown', '') THEN fname END AS fname, CASE WHEN lname NOT IN ('N/A', 'unknown', '') THEN lname END AS lname,
    CASE WHEN principal NOT IN ('N/A', 'unknown', '') THEN principal END AS principal, CASE WHEN emailid NOT IN ('N/A', 'unknown', '') THEN emailid END AS emailid,
    CASE WHEN mobile NOT IN ('N/A', 'unknown', '') THEN mobile END AS mobile, CASE WHEN ipaddress NOT IN ('N/A', 'unknown', '') THEN ipaddress END AS ipaddress,
    CASE WHEN source_file NOT IN ('N/A', 'unknown', '') THEN source_file END AS source_file)
FROM person_records
"""
