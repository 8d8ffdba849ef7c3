"""One person from many rows: rows that share an email or phone, through any chain of others.

Instead of linking rows with each other, each email and each phone is represented by
the lowest record id that has it.  Only rows whose email and phone have different
representatives add an edge to the graph, so it stays far smaller than the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlsmith.functions.phones import ten_digits
from etlsmith.operators.components import EDGES_OF_A_TASK, connected
from etlsmith.operators.joins import look_up
from etlsmith.session import settled


def link_people(rows: DataFrame, edges_of_a_task: int = EDGES_OF_A_TASK) -> DataFrame:
    """``rows`` with their ``person_id``: the lowest ``record_id`` among all rows of the person.

    Rows belong together if they share ``record_id``, ``emailid`` (in any case) or the
    ten digits of ``mobile``.  Missing values link nothing.
    """
    rows = settled(rows.withColumn("_email", F.lower("emailid")).withColumn("_phone", ten_digits("mobile")), "linked")
    for key, first in (("_email", "_by_email"), ("_phone", "_by_phone")):
        lowest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("record_id").alias(first))
        rows = look_up(rows, lowest, key)
    rows = settled(rows.withColumn("_owner", F.coalesce("_by_email", "_by_phone", "record_id")).drop("_email", "_phone"), "linked")
    # Copies of a record are normally equal; where they are not, their owners are linked too.
    copies = Window.partitionBy("record_id").orderBy("_owner")
    owners = rows.select("record_id", "_owner").distinct().select(F.lag("_owner").over(copies).alias("a"), F.col("_owner").alias("b"))
    edges = owners.union(rows.select("_by_email", "_by_phone")).where("a <> b")
    people = connected(edges, edges_of_a_task).select(F.col("id").alias("_owner"), "component")
    linked = look_up(rows.drop("_by_email", "_by_phone"), people, "_owner")
    return linked.withColumn("person_id", F.coalesce("component", "_owner")).drop("component", "_owner")


def best_records(linked: DataFrame, columns: Sequence[str] = ("fname", "lname", "emailid", "mobile", "ipaddress")) -> DataFrame:
    """One row per ``person_id``: each column from the lowest record that has it, and the latest passport.

    ``records`` counts distinct record ids.  Everything is summed up before the
    shuffle, so a person may hold any share of the rows.
    """
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("record_id", c)))[c].alias(c)
    latest = F.max(F.when(F.col("passport_expire").isNotNull(), F.struct("passport_expire", (-F.col("record_id")).alias("age"), "passport_make")))
    people = linked.groupBy("person_id").agg(*map(first, columns), latest.alias("passport"))
    counts = linked.select("person_id", "record_id").distinct().groupBy("person_id").agg(F.count("*").alias("records"))
    return people.join(counts, "person_id").select("person_id", "records", *columns, "passport.passport_make", "passport.passport_expire")
