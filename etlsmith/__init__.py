"""etlsmith: batch and streaming cleansing of person records on Spark.

The package is organised by what the code touches:

* ``functions``  - column expressions (email, phone, network, time and name rules)
* ``operators``  - DataFrame to DataFrame steps (deduplication, quality reports,
  delimited records, keyed version history, synthetic data)
* ``sources``    - readers for tables, delimited, JSON, text, Parquet and ORC files
* ``sinks``      - file writers and catalog tables (partition overwrite, recovery)
* ``streaming``  - Structured Streaming sources, sinks, runners and stateful jobs
* ``plans``      - end-to-end jobs over a folder of input tables, each a function
  ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
