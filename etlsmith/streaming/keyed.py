"""A keyed table kept from a stream of delimited lines, with its version log.

Each batch appends its accepted lines to a log folder ``batch_id=N``,
overwriting that folder, so a replayed batch writes the same versions again
instead of adding copies.  Every few batches, the newest version of each key is
merged into a snapshot beside the log; the visible table is read from the last
snapshot and the batches after it.  The newest-n history and the table as of a past
moment are read from the log.  A log belongs to one checkpoint, because a new
checkpoint restarts batch ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from etlsmith.operators import keyed
from etlsmith.sinks.snapshots import NONE, later_batches, merge_due, newest_snapshot
from etlsmith.streaming.sinks import to_batches


def snapshots(log_path: str) -> str:
    """Folder of the snapshots that belong to a log."""
    return f"{log_path.rstrip('/')}-snapshots"


def log_writer(log_path: str, merge_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing a batch's accepted lines to ``log_path/batch_id=N``.

    Every ``merge_every`` batches it also merges what came since the last snapshot into a new one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed.accepted_profiles(batch).write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
        merge_due(spark, snapshots(log_path), batch_id, merge_every, lambda path: _merged(spark, log_path).write.mode("overwrite").parquet(path))

    return write


def start_profile_log(
    lines: DataFrame, log_path: str, checkpoint: str, trigger: str | None = "10 seconds", merge_every: int = 50
) -> StreamingQuery:
    """Start the stream that keeps the version log of profile lines."""
    return to_batches(lines, log_writer(log_path, merge_every), checkpoint, trigger=trigger)


def _merged(spark: SparkSession, log_path: str) -> DataFrame:
    """The newest version of each key, from the last snapshot and the batches after it."""
    upto = newest_snapshot(spark, snapshots(log_path))
    rows = later_batches(spark, log_path, upto).drop("batch_id").withColumn("versions", F.lit(1).cast("long"))
    if upto > NONE:
        rows = rows.unionByName(spark.read.parquet(f"{snapshots(log_path)}/upto={upto}"))
    return keyed.merged_versions(rows)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every logged version (accepted line) with its batch id."""
    return spark.read.parquet(log_path)


def current_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The visible keyed table: newest version per key and its version count."""
    return _merged(spark, log_path).select("row_key", *keyed.PROFILE_FIELDS, "versions")


def compact(spark: SparkSession, log_path: str, out_path: str, mode: str = "error") -> None:
    """Write the current table to ``out_path``, a snapshot readers can use without the log.

    ``mode`` is the save mode; by default an existing folder is an error.
    """
    current_table(spark, log_path).write.mode(mode).parquet(out_path)
