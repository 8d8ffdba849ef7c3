"""Connected components of graphs of any shape and size.

In each round every node joins its first neighbour in some order, and the graph of
those first neighbours is what remains.  The order is shuffled after every second
round, so long chains shrink as fast as anything else: the number of edges falls
geometrically, and rounds grow with its logarithm.  Once the edges fit into one
task, it finishes the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlsmith.operators.joins import look_up
from etlsmith.session import in_few_tasks, settled

EDGES_OF_A_TASK = 1 << 20


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids on the edges ``a``-``b``, each with the smallest id that it is connected to."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return ids, ids[root]


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, smallest_reachable(*map(np.concatenate, zip(*held))))), ["id", "component"])


def _tidy(edges: DataFrame, held: int | None) -> DataFrame:
    """Each edge between different nodes once."""
    once = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return settled(once if held is None else in_few_tasks(once, held), "edges")


def connected(edges: DataFrame, edges_of_a_task: int = EDGES_OF_A_TASK, held: int | None = None) -> DataFrame:
    """Every ``id`` on the edges between long ids ``a`` and ``b``, with its ``component``: the smallest id it reaches.

    Repeated edges, and edges with a null, count for nothing.  Ids without an edge to
    another id have no row.  ``held`` is about the number of ids, if known; few of them take few tasks.
    """
    edges, rounds = _tidy(edges, held), []
    while edges.count() > edges_of_a_task:
        place = _order(len(rounds) // 2)
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(place("b").alias("place"), "b")).alias("near"))
        moved = F.when(place("a") < F.col("near.place"), F.col("a")).otherwise(F.col("near.b"))
        joined = settled(first.select(F.col("a").alias("id"), moved.alias("head")), "heads")
        side = lambda name: joined.select(F.col("id").alias(name), F.col("head").alias(f"{name}_head"))
        heads = look_up(look_up(edges, side("a"), "a"), side("b"), "b")
        edges = _tidy(heads.select(F.col("a_head").alias("a"), F.col("b_head").alias("b")), held)
        rounds.append(joined)
    labels = settled(edges.coalesce(1).mapInArrow(_finished, "id long, component long"), "components")
    for joined in reversed(rounds):
        known = look_up(joined, labels.withColumnRenamed("id", "head"), "head")
        labels = settled(known.select("id", F.coalesce("component", "head").alias("component")), "components")
    if not rounds:
        return labels
    least = labels.groupBy("component").agg(F.min("id").alias("least"))
    return settled(look_up(labels, least, "component").select("id", F.col("least").alias("component")), "components")


def _order(turn: int):
    """By id at first, then by a new hash each turn."""
    def place(name: str) -> Column:
        return F.xxhash64(name, F.lit(turn)) if turn else F.col(name)

    return place
