"""Session helpers: locating input tables and a shared work folder.

Jobs that write files (tables, stream outputs, checkpoints) write under the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared storage
every executor can reach.  Each run takes a fresh sub-folder, so runs never
overwrite each other's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; the schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints.

    Taken from ``spark.checkpoint.dir``, or from a folder set with
    ``SparkContext.setCheckpointDir``.  Only a local-mode session with
    neither gets a fresh temporary folder, set as its checkpoint folder; on a
    cluster one of the two is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="etlsmith-"))
        root = spark.sparkContext.getCheckpointDir()
    return full_uri(spark, root).rstrip("/")


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that Spark and other readers in tasks take it for the same place."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/etlsmith/{job}-{uuid.uuid4().hex[:12]}"


def settled(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back.

    Later jobs then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_few_tasks(rows: DataFrame, held: int, each: int = 1 << 11) -> DataFrame:
    """``rows`` in no more tasks than ``held`` of them need, with at least ``each`` in one.

    A task takes a tenth of a second besides its rows, and longer with Python.  So small
    results take their time by the number of tasks that a shuffle deals them to.
    """
    return rows.coalesce(max(1, -(-held // each)))


def unique_name(prefix: str) -> str:
    """A catalog or view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
