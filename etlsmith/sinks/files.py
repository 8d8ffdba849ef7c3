"""File writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SAVE_MODES = ("append", "overwrite", "ignore", "error")


def write_files(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` under ``path`` in ``fmt`` with a save mode and writer options.

    ``partition_by`` makes one ``col=value`` folder level per column; NULL
    values go to Spark's default partition folder.  Rows are brought together by
    those columns first, so each folder gets few files; large ones get several.
    """
    if mode not in SAVE_MODES + ("errorifexists",):
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
