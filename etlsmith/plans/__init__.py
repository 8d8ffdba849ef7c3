"""End-to-end jobs over a folder of input tables.

Each job is a function ``(spark, tables_dir, **params) -> DataFrame``.  Where the
result can be stated in SQL, a ``*_SQL`` constant beside the job gives it over
the same tables (written for DuckDB, with each table registered as a view
under its own name); the test suite compares the two.
"""
