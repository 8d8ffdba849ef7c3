"""Deduplication and duplicate reports over key columns.

Keys are compared exactly as stored and NULL equals NULL, which is how Spark
groups and partitions.  A single key may hold a large share of all rows, so
every step here reduces rows before the shuffle:

* ``deduplicate`` uses ``row_number() = 1``; Spark plans it with a partial
  ``WindowGroupLimit`` on the map side, so each task ships at most one row per
  key, however hot the key.
* the reports are hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row of each key by ``order_by`` (ascending, NULLs first)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return (
        df.withColumn("_dedup_rank", F.row_number().over(window))
        .where(F.col("_dedup_rank") == 1)
        .drop("_dedup_rank")
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str], id_col: str | None = None) -> DataFrame:
    """One row per key found on more than one row: ``rows`` and, with ``id_col``, ``distinct_ids``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if id_col is not None:
        aggs.append(F.count_distinct(F.col(id_col)).alias("distinct_ids"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("rows") > 1)


def top_groups(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` keys with most rows, largest first, ties broken by the keys (NULLs first).

    ``rank`` is the 1-based position.  Spark runs the ordered limit as a
    per-task top-n followed by a merge of at most ``n`` rows per task.
    """
    order = [F.col("rows").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    top = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(n)
    # The window runs over the n rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *keys, "rows")
