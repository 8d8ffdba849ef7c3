"""Tables kept as numbered batches of changes, merged into a new snapshot now and then.

A batch writes only what it changed.  Readers take the newest complete snapshot and
the batches after it, so neither side handles more than has changed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NONE = -1


def newest_snapshot(spark: SparkSession, path: str) -> int:
    """The last batch held in the newest complete snapshot below ``path``; ``NONE`` if there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/upto=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found or []), default=NONE)


def later_batches(spark: SparkSession, path: str, upto: int) -> DataFrame:
    """Rows of the batches after ``upto``; the folders of earlier ones are not read."""
    return spark.read.parquet(path).where(F.col("batch_id") > upto)


def merge_due(spark: SparkSession, path: str, batch_id: int, every: int, write: Callable[[str], None]) -> bool:
    """Call ``write`` with the folder for a new snapshot if ``every`` batches came since the last one.

    A batch that is replayed finds its snapshot there and leaves it.
    """
    if batch_id - newest_snapshot(spark, path) < every:
        return False
    write(f"{path}/upto={batch_id}")
    return True
