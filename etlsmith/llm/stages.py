"""Helpers shared by operators that work in several Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23

_kept: dict[Any, Any] = {}


def kept(name: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``name``, kept in this worker from task to task.

    A worker serves one step after the other, so it keeps one thing only: the next
    step's takes the place of the last one's, which would fill the executor otherwise.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def keep_nothing() -> None:
    """Frees what an earlier step kept in this worker."""
    _kept.clear()


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows; from now on their session hands rows to Python 8 MB at a time.

    A batch is held several times over, in the JVM and in each Python worker, so
    with long texts the default of 64 MB fills an executor.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return texts


def perhaps_among(rows: DataFrame, column: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``column`` is found in that of ``ids``, and few others; ``left_anti`` gives the rest.

    It joins a table of one bit per hash value, which has at most 131,072 rows however
    many ids there are; when it fills up, more rows pass, so callers join what passes.
    It spares rows that the join would drop the way through a shuffle.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    word, bit = F.shiftright(slot, 6).cast("int"), (slot % 64).cast("int")
    bits = (
        ids.where(F.col(column).isNotNull()).select(word.alias("_word"), bit.alias("_bit"))
        .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    return rows.join(F.broadcast(bits), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), how)
