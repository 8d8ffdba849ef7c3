"""An archive of topic messages, each kept once however often it is read.

A topic may be read again from an earlier offset, after a restart or on purpose.  What
has been archived is remembered as ranges of offsets, held in the stream's state per
span of a topic partition.  Offsets mostly follow one another, so a span of 65,536
messages takes one range, and a batch touches only the spans that it has messages of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from etlsmith.streaming.sinks import to_files
from etlsmith.streaming.sources import MESSAGE_SCHEMA

SPAN_BITS = 16
STATE = "firsts array<long>, lasts array<long>"
FOLDERS = ("topic", "msg_date")


class OffsetRanges:
    """A set of offsets, kept as sorted ranges that don't touch."""

    def __init__(self, firsts: list[int] = (), lasts: list[int] = ()):
        self.firsts, self.lasts = np.array(firsts, np.int64), np.array(lasts, np.int64)

    def holds(self, offsets: np.ndarray) -> np.ndarray:
        """Which of ``offsets`` are in the set."""
        at = np.searchsorted(self.firsts, offsets, side="right")
        return offsets <= np.append(np.iinfo(np.int64).min, self.lasts)[at]

    def add(self, offsets: np.ndarray) -> None:
        """Add offsets that are not in the set yet."""
        firsts, lasts = (np.sort(np.append(x, offsets)) for x in (self.firsts, self.lasts))
        apart = firsts[1:] > lasts[:-1] + 1
        self.firsts, self.lasts = firsts[np.append(True, apart)[: len(firsts)]], lasts[np.append(apart, True)[: len(lasts)]]


def _unseen(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The first copy of each message of one span that no earlier batch had."""
    archived = OffsetRanges(*state.get) if state.exists else OffsetRanges()
    for rows in parts:
        new = rows[~archived.holds(rows["msg_offset"].to_numpy())].drop_duplicates("msg_offset")
        archived.add(new["msg_offset"].to_numpy())
        yield new[MESSAGE_SCHEMA.names]
    state.update((archived.firsts.tolist(), archived.lasts.tolist()))


def first_copies(messages: DataFrame) -> DataFrame:
    """A stream of messages without those whose topic, partition and offset it had before."""
    spans = messages.select(*MESSAGE_SCHEMA.names, F.shiftright("msg_offset", SPAN_BITS).alias("_span"))
    return spans.groupBy("topic", "kafka_partition", "_span").applyInPandasWithState(_unseen, MESSAGE_SCHEMA, STATE, "append", "NoTimeout")


def start_archive(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = "5 seconds") -> list[StreamingQuery]:
    """Each message appended once, as received, to Parquet files below ``out``, in folders by topic and day.

    The day is that of the message's own time, so late messages go where they belong.
    Null, blank and broken payloads are kept.
    """
    dated = first_copies(messages).withColumn("msg_date", F.col("msg_time").cast("date"))
    return [to_files(dated, out, checkpoint, trigger=trigger, partition_by=FOLDERS)]


def archived_messages(spark: SparkSession, out: str) -> DataFrame:
    """All messages of an archive; filters on ``topic`` and ``msg_date`` read only their folders."""
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("msg_date", T.DateType())])
    return spark.read.schema(schema).parquet(out).select("topic", "kafka_partition", "msg_offset", "msg_key", "payload", "msg_time", "msg_date")
