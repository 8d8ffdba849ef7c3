"""Streaming sinks and the trigger and start options shared by every stream job."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from etlsmith.session import full_uri

LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger by name.

    ``'available_now'`` processes everything present, in as many batches as
    the source limits allow, then stops; ``'once'`` does it in one batch;
    ``None`` runs batches back to back; ``'continuous:<interval>'`` runs
    continuous processing (map-only plans); any other text is a processing
    interval such as ``'5 seconds'``.
    """
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger.startswith("continuous:"):
        return writer.trigger(continuous=trigger.split(":", 1)[1])
    return writer.trigger(processingTime=trigger)


def with_checkpoint(df: DataFrame, writer: DataStreamWriter, checkpoint: str) -> DataStreamWriter:
    """Keep the query's progress in ``checkpoint``.

    Spark's usual way to write its logs starts several processes for each file on a
    local or mounted file system, which takes longer than a small batch.  There the
    session uses the plain way, which also renames finished files into place.
    """
    conf = df.sparkSession.conf
    if full_uri(df.sparkSession, checkpoint).startswith("file:"):
        if conf.get(LOG_WRITER, None) is None:
            conf.set(LOG_WRITER, LOCAL_LOG_WRITER)
    elif conf.get(LOG_WRITER, None) == LOCAL_LOG_WRITER:
        conf.unset(LOG_WRITER)
    return writer.option("checkpointLocation", checkpoint)


def to_console(df: DataFrame, rows: int = 20, mode: str = "append", trigger: str | None = "5 seconds") -> StreamingQuery:
    """Print the first ``rows`` rows of each batch untruncated.

    Each batch is processed whole, but tasks hand over no more than the rows to print.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        rule = "-" * 43
        print(f"{rule}\nBatch: {batch_id}\n{rule}")
        batch.orderBy(F.monotonically_increasing_id()).show(rows, truncate=False)

    return with_trigger(df.writeStream.foreachBatch(show).outputMode(mode), trigger).start()


def to_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: str | None = "5 seconds",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append files to ``path``, in folders by ``partition_by``; the sink's own log makes each batch land exactly once."""
    writer = with_checkpoint(df, df.writeStream.format(fmt).outputMode("append"), checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start(path)


def to_table(df: DataFrame, name: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Append to a catalog table, which SQL can query while the stream runs."""
    writer = with_checkpoint(df, df.writeStream.outputMode("append"), checkpoint)
    return with_trigger(writer, trigger).toTable(name)


def kafka_records(df: DataFrame) -> DataFrame:
    """Rows as the Kafka sink takes them: a NULL key and the ``value`` text as bytes."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def to_kafka(
    df: DataFrame, servers: str, topic: str, checkpoint: str, trigger: str | None = "5 seconds"
) -> StreamingQuery:
    """Publish the ``value`` column to a topic, with no message key."""
    writer = (
        kafka_records(df).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def to_memory(df: DataFrame, name: str, mode: str = "append", trigger: str | None = None) -> StreamingQuery:
    """Keep the output in driver memory as a table named ``name``; for small results only."""
    writer = df.writeStream.format("memory").queryName(name).outputMode(mode)
    return with_trigger(writer, trigger).start()


def to_writer(
    df: DataFrame, writer, checkpoint: str, trigger: str | None = "5 seconds"
) -> StreamingQuery:
    """Deliver rows to ``writer``, which makes each batch visible as a whole.

    ``begin(epoch_id)`` and ``publish(epoch_id)`` are called where the query runs,
    before and after a batch.  In between, ``open(partition_id, epoch_id)``,
    ``process(row)`` and ``close(error)`` are called in the tasks, for one partition
    each.  An exception fails the batch, which is then replayed with the same epoch
    id when the query restarts, perhaps in other partitions.
    """
    def deliver(batch: DataFrame, epoch_id: int) -> None:
        writer.begin(epoch_id)
        batch.foreachPartition(_written(writer, epoch_id))
        writer.publish(epoch_id)

    return to_batches(df, deliver, checkpoint, trigger=trigger)


def _written(writer, epoch_id: int):
    def write(rows) -> None:
        if not writer.open(TaskContext.get().partitionId(), epoch_id):
            return
        try:
            for row in rows:
                writer.process(row)
        except Exception as error:
            writer.close(error)
            raise
        writer.close(None)

    return write


def to_batches(
    df: DataFrame, handler, checkpoint: str, mode: str = "append", trigger: str | None = "5 seconds"
) -> StreamingQuery:
    """Hand each batch to ``handler(batch_df, batch_id)`` as a DataFrame."""
    stream = with_checkpoint(df, df.writeStream.foreachBatch(handler).outputMode(mode), checkpoint)
    return with_trigger(stream, trigger).start()


class JsonLinesPartitionWriter:
    """Writes each batch as JSON-lines files, one per partition, to a folder ``epoch=N`` under ``target``.

    Every attempt at a batch has a hidden folder of its own, which gets its final name
    once all partitions are written.  So readers see each batch once and whole, also
    when a failed one is replayed in fewer partitions.  ``target`` may be on any file
    system that pyarrow supports and that renames folders in one step.
    """

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def _place(self, folder: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(f"{self.target}/{folder}" if ":" in self.target else f"{os.path.abspath(self.target)}/{folder}")

    def begin(self, epoch_id: int) -> None:
        self.attempt = f".epoch={epoch_id}-{uuid.uuid4().hex}"
        files, folder = self._place(self.attempt)
        files.create_dir(folder, recursive=True)

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.files, folder = self._place(self.attempt)
        self.final = f"{folder}/part-{partition_id:05d}.jsonl"
        self.draft = f"{folder}/.part-{partition_id:05d}-{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.draft)
        return True

    def process(self, row) -> None:
        self.out.write((json.dumps(row.asDict(), default=str, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error: Exception | None) -> None:
        self.out.close()
        if error is None:
            self.files.move(self.draft, self.final)

    def publish(self, epoch_id: int) -> None:
        files, attempt = self._place(self.attempt)
        final = self._place(f"epoch={epoch_id}")[1]
        if files.get_file_info(final).type == FileType.NotFound:
            files.move(attempt, final)
        else:
            # Published before, by a run that ended before the query could note it.
            files.delete_dir(attempt)
