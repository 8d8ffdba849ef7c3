"""Who is who: one record per person, and an account name for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.functions.phones import ten_digits
from etlsmith.operators import cleansing
from etlsmith.operators.identity import best_records, link_people
from etlsmith.operators.naming import unique_names
from etlsmith.plans.audits import PLACEHOLDERS, replace_values
from etlsmith.session import fresh_dir, read_table, unique_name
from etlsmith.sinks import tables

REALM = "@HADOOP.COM"


def unify_people(spark: SparkSession, tables_dir: str, members: str | None = None) -> DataFrame:
    """One best record per person from all raw rows linked by a shared email or phone.

    Table ``members`` (by default one with a new name) keeps the ``person_id`` of every ``record_id``.
    """
    raw = read_table(spark, tables_dir, "person_records").drop("principal", "source_file")
    raw = replace_values(cleansing.trim_strings(raw), PLACEHOLDERS)
    linked = link_people(raw.withColumn("mobile", ten_digits("mobile")))
    members = members or unique_name("person_members")
    pairs = linked.select("record_id", "person_id").distinct()
    tables.create_table(spark, members, pairs.schema, location=fresh_dir(spark, "person_members"), overwrite_mode="static")
    tables.replace_table(pairs, members)
    return best_records(linked)


def unique_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An account principal for each cleansed person that no other person has."""
    people = cleansing.clean_people(read_table(spark, tables_dir, "person_records"))
    people = people.select(*cleansing.PERSON_KEYS, F.col("principal").alias("base"))
    return unique_names(people, "base", cleansing.PERSON_KEYS, REALM)
