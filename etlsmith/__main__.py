"""Command line: run a batch job over a folder of input tables.

    spark-submit etlsmith/__main__.py clean /data/tables --as-of 2024-01-01
    python -m etlsmith quality /data/tables

``clean`` publishes the cleansed table and prints its name and the people per
partition; ``quality`` prints the one-row quality report; ``generate`` writes
synthetic dirty rows as CSV, TSV, PSV or JSON lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="etlsmith", description="Cleansing jobs for person records on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    clean = commands.add_parser("clean", help="publish the cleansed, partitioned people table")
    clean.add_argument("tables_dir")
    clean.add_argument("--as-of", default="2024-01-01")
    quality = commands.add_parser("quality", help="print the quality report of the intake")
    quality.add_argument("tables_dir")
    generate = commands.add_parser("generate", help="write synthetic dirty person rows")
    generate.add_argument("out")
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument("--layout", choices=["csv", "tsv", "psv", "json"], default="csv")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"etlsmith-{args.command}").getOrCreate()
    if args.command == "clean":
        from etlsmith.plans.people import clean_people

        table = clean_people(spark, args.tables_dir, args.as_of)
        table.groupBy("network", "priority").agg(F.count(F.lit(1)).alias("people")).show()
    elif args.command == "quality":
        from etlsmith.plans.people import clean_people_quality

        clean_people_quality(spark, args.tables_dir).show(truncate=False)
    else:
        from etlsmith.operators.synthetic import generate_people, write_people

        write_people(generate_people(spark, args.rows, args.seed), args.out, args.layout)


if __name__ == "__main__":
    main()
