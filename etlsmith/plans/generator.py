"""Synthetic dirty person data at the scale of the real intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlsmith.operators.synthetic import generate_people as generate, write_people
from etlsmith.session import fresh_dir, read_table


def generate_people(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = 42,
    as_of: str = "2024-01-01",
    layout: str = "csv",
) -> DataFrame:
    """Generate ``n`` rows (by default as many as ``person_records`` holds) and write them.

    The rows are written in ``layout`` (csv, tsv, psv with a header, or json
    lines) under a fresh folder; the generated rows are returned.
    """
    if n is None:
        n = read_table(spark, tables_dir, "person_records").count()
    people = generate(spark, n, seed, as_of)
    write_people(people, f"{fresh_dir(spark, 'generate_people')}/{layout}", layout)
    return people
