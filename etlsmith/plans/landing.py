"""Jobs over the lines of landed files held as a table (file name, line number, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.operators.records import remove_header_lines as drop_headers
from etlsmith.session import read_table


def remove_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy of each delimited file's header removed; roster and JSON files kept whole."""
    lines = read_table(spark, tables_dir, "text_files")
    has_header = ~F.col("file_name").startswith("landing/roster/") & ~F.col("file_name").endswith(".json")
    return drop_headers(lines, has_header=has_header).select("file_name", "line_no", "line")


REMOVE_HEADER_LINES_SQL = """
WITH headers AS (
  SELECT file_name, line FROM text_files
  WHERE line_no = 1 AND NOT starts_with(file_name, 'landing/roster/') AND NOT ends_with(file_name, '.json')
)
SELECT t.file_name, t.line_no, t.line FROM text_files t
WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE h.file_name = t.file_name AND h.line = t.line)
"""
