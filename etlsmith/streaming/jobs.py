"""Stream jobs: each starts one or more queries and returns them.

A job takes a streaming DataFrame of messages (from any source in
``etlsmith.streaming.sources``), output and checkpoint paths, and a trigger.
The default trigger is a fixed interval; ``'available_now'`` runs a
backfill over everything present and stops.  Payloads that are not one JSON
object go to a quarantine query with its own checkpoint next to the main one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from etlsmith.operators.jsonrecords import (
    PERSON_MESSAGE_FIELDS,
    decode_json,
    decode_messages,
    non_empty,
    split_decoded,
    text_schema,
)
from etlsmith.session import full_uri
from etlsmith.sinks import tables
from etlsmith.sources.files import relative_name
from etlsmith.streaming import people, sources
from etlsmith.streaming.sinks import to_batches, to_console, to_files, to_kafka, to_table, to_writer


def side_checkpoint(checkpoint: str, name: str) -> str:
    """Checkpoint folder of a companion query, next to the main one."""
    return f"{checkpoint.rstrip('/')}-{name}"


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to end (for bounded triggers), raising the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def _quarantine(
    quarantine_rows: DataFrame, path: str | None, checkpoint: str, trigger: str | None
) -> list[StreamingQuery]:
    if path is None:
        return []
    return [to_files(quarantine_rows, path, side_checkpoint(checkpoint, "quarantine"), trigger=trigger)]


def start_validation(
    messages: DataFrame, table: str, location: str, checkpoint: str, quarantine: str | None = None,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """Validated messages appended to catalog table ``table`` (stored at ``location``), which SQL can query."""
    validated, bad = people.validate_people(messages)
    tables.create_table(messages.sparkSession, table, validated.schema, location=location)
    return [to_table(validated, table, checkpoint, trigger)] + _quarantine(bad, quarantine, checkpoint, trigger)


def start_json_validation(
    records: DataFrame, out: str, checkpoint: str, quarantine: str | None = None,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """Validated person records (one JSON payload per row) appended as Parquet files to ``out``."""
    validated, bad = people.validate_people(records)
    return [to_files(validated, out, checkpoint, trigger=trigger)] + _quarantine(bad, quarantine, checkpoint, trigger)


def start_enrichment(
    messages: DataFrame, lookup: DataFrame, out: str, checkpoint: str, quarantine: str | None = None,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """Valid messages joined to the lookup's pass row, appended as Parquet files to ``out``."""
    validated, bad = people.validate_people(messages)
    enriched = people.enrich_people(validated, lookup)
    return [to_files(enriched, out, checkpoint, trigger=trigger)] + _quarantine(bad, quarantine, checkpoint, trigger)


def start_enrichment_single_pass(
    messages: DataFrame, lookup: DataFrame, out: str, quarantine: str, checkpoint: str,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """``start_enrichment`` reading and parsing each message once for both outputs.

    One query hands each decoded batch to ``foreachBatch``, which persists it
    and writes the enriched rows to ``out/batch_id=N`` and the quarantined
    messages to ``quarantine/batch_id=N``.  A replayed batch rewrites its own
    folders, so nothing is written twice.  Readers see ``batch_id`` as a
    partition column.
    """
    decoded = decode_json(messages.where(non_empty("payload")), "payload", text_schema(PERSON_MESSAGE_FIELDS))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows, bad = split_decoded(batch)
            enriched = people.enrich_people(people.validate_decoded(rows), lookup)
            enriched.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return [to_batches(decoded, write, checkpoint, trigger=trigger)]


def start_labelling(
    messages: DataFrame, lookup: DataFrame, out: str, checkpoint: str, quarantine: str | None = None,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """Every message with a flag labelled pass or fail, appended as Parquet files to ``out``."""
    validated, bad = people.validate_people(messages)
    labelled = people.label_people(validated, lookup)
    return [to_files(labelled, out, checkpoint, trigger=trigger)] + _quarantine(bad, quarantine, checkpoint, trigger)


def start_json_publish(
    messages: DataFrame, lookup: DataFrame, checkpoint: str, servers: str | None = None,
    topic: str | None = None, path: str | None = None, quarantine: str | None = None,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """Enriched rows published as keyless JSON values to a topic, or to a folder of ``value`` rows."""
    validated, bad = people.validate_people(messages)
    values = people.json_values(people.enrich_people(validated, lookup))
    main = to_kafka(values, servers, topic, checkpoint, trigger) if servers else to_files(values, path, checkpoint, trigger=trigger)
    return [main] + _quarantine(bad, quarantine, checkpoint, trigger)


def start_email_counts(
    messages: DataFrame, out: str, checkpoint: str, quarantine: str | None = None,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """Running message counts per email flag, the whole table emitted each trigger.

    The counts live in the query's state store (in the checkpoint); complete
    mode hands every batch the full result, which is written to
    ``out/batch_id=N`` (a replay rewrites the same folder).  ``latest_table``
    reads the newest one.
    """
    validated, bad = people.validate_people(messages)
    counts = validated.groupBy("is_email_valid").agg(F.count(F.lit(1)).alias("messages"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    main = to_batches(counts, emit, checkpoint, mode="complete", trigger=trigger)
    return [main] + _quarantine(bad, quarantine, checkpoint, trigger)


def latest_table(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete table written by a complete-mode job, without its batch id."""
    tables_by_batch = spark.read.parquet(out)
    newest = tables_by_batch.agg(F.max("batch_id").alias("batch_id"))
    return tables_by_batch.join(newest, "batch_id", "left_semi").drop("batch_id")


def start_custom_delivery(
    messages: DataFrame, lookup: DataFrame, writer, checkpoint: str, quarantine: str | None = None,
    trigger: str | None = "5 seconds",
) -> list[StreamingQuery]:
    """Enriched rows delivered through ``writer``, opened once per partition per batch."""
    validated, bad = people.validate_people(messages)
    main = to_writer(people.enrich_people(validated, lookup), writer, checkpoint, trigger)
    return [main] + _quarantine(bad, quarantine, checkpoint, trigger)


def start_console_preview(
    messages: DataFrame, lookup: DataFrame, rows: int = 20, trigger: str | None = "5 seconds"
) -> list[StreamingQuery]:
    """Each batch of enriched rows printed to the console."""
    validated, _ = people.validate_people(messages)
    return [to_console(people.enrich_people(validated, lookup), rows, trigger=trigger)]


def start_stream_cleansing(
    spark: SparkSession, messages: DataFrame, work: str, table: str, checkpoint: str,
    quarantine: str | None = None, as_of: str | dt.date = "2024-01-01", trigger: str | None = "5 seconds",
    merge_every: int = 50,
) -> list[StreamingQuery]:
    """Cleanse streamed person messages into a deduplicated, partitioned table.

    The earliest message per person is kept in the state store; each batch
    receives the persons it changed (update mode) and writes them under
    ``work/changes``, keyed by batch id so a replay changes nothing.  Now and then
    they are merged into a partitioned snapshot under ``work/snapshots``.
    """
    decoded, bad = decode_messages(messages)
    earliest = people.earliest_per_person(people.as_person_records(decoded))

    def publish(batch: DataFrame, batch_id: int) -> None:
        people.publish_changes(spark, people.flatten_earliest(batch), batch_id, work, table, as_of, merge_every)

    main = to_batches(earliest, publish, checkpoint, mode="update", trigger=trigger)
    return [main] + _quarantine(bad, quarantine, checkpoint, trigger)


def start_landing_lines(
    lines: DataFrame, root: str, out: str, checkpoint: str, trigger: str | None = "5 seconds"
) -> list[StreamingQuery]:
    """Lines of landed files tagged with their path relative to ``root``, appended to ``out``."""
    tagged = lines.select(relative_name(root, "file_path").alias("file_name"), "line")
    return [to_files(tagged, out, checkpoint, trigger=trigger)]



def start_spool_ingest(
    spark: SparkSession, spool: str, archive: str, out: str, checkpoint: str,
    max_files: int = 1, trigger: str | None = "10 seconds",
) -> list[StreamingQuery]:
    """Ingest a spool folder of text files as event bodies (non-empty lines), archiving consumed files.

    Spark moves each file under ``archive`` once a later batch is planned; the
    files of the final batch are moved by ``finish_spool`` after the run.
    """
    lines = sources.text_lines(spark, spool, max_files=max_files, archive_dir=archive)
    return start_landing_lines(lines.where(F.col("line") != ""), spool, out, checkpoint, trigger)


def consumed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``path`` of every file that a stream's committed batches have read, from the log in its checkpoint."""
    done = spark.read.text(f"{checkpoint.rstrip('/')}/commits").select(F.max(F.col("_metadata.file_name").try_cast("long"))).first()[0]
    log = spark.read.text(f"{checkpoint.rstrip('/')}/sources/0").select(F.from_json("value", "path string, batchId long").alias("file"))
    return log.where(F.col("file.batchId") <= F.lit(done)).select(F.url_decode(F.replace(F.col("file.path"), F.lit("+"), F.lit("%2B"))).alias("path")).distinct()


def _archived(archive: str):
    """Moves files to their full path below ``archive``; gives the paths of those that were still there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = FileSystem.from_uri(archive)[1].rstrip("/")
        for batch in batches:
            moved = []
            for uri in batch.column("path").to_pylist():
                scheme, _, rest = uri.partition(":")
                files, path = FileSystem.from_uri(f"{scheme}:{quote(rest)}")
                if files.get_file_info(path).type == FileType.File:
                    files.create_dir(os.path.dirname(target + path), recursive=True)
                    files.move(path, target + path)
                    moved.append(uri)
            yield pa.RecordBatch.from_arrays([pa.array(moved, pa.string())], ["path"])

    return run


def finish_spool(spark: SparkSession, archive: str, checkpoint: str) -> int:
    """Move every consumed file that is still in the spool to the archive, those without any event included.

    Files keep their full path under ``archive``, as with Spark's own archiving.
    Tasks move them; only their number comes back.
    """
    return consumed_files(spark, checkpoint).mapInArrow(_archived(full_uri(spark, archive)), "path string").count()
