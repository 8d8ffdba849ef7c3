"""Joins that stay spread out however many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per ``key``; nulls where it has none.

    A key on more than a thousandth of all rows would fill one task.  There are at
    most a thousand such keys, so their rows of ``table`` are sent to all tasks
    instead, and only the rows of other keys are shuffled.
    """
    frequent = [k for k in rows.select(key).freqItems([key], FREQUENT).first()[0] or [] if k is not None]
    if not frequent:
        return rows.join(table, key, "left")
    known = F.col(key).isin(frequent)
    spread = rows.where(known).join(F.broadcast(table.where(known)), key, "left")
    others = rows.where(F.coalesce(~known, F.lit(True))).join(table.where(~known), key, "left")
    return spread.unionByName(others)
