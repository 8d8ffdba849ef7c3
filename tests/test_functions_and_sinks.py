"""Function registration, the JSON-lines folder source, the memory sink and interval triggers."""

from __future__ import annotations

import json

from etlsmith.functions.udf import apply_function, register_python_function, register_sql_function
from etlsmith.functions.units import CELSIUS_TO_FAHRENHEIT_SQL_BODY, celsius_to_fahrenheit


def test_python_and_sql_functions_agree(spark):
    df = spark.createDataFrame([(20.0,), (-3.5,), (None,), (float("nan"),)], "c double")
    to_f = apply_function(lambda c: None if c is None else c * 9.0 / 5.0 + 32.0, "double")
    register_python_function(spark, "py_fahrenheit", lambda c: None if c is None else c * 9.0 / 5.0 + 32.0, "double")
    register_sql_function(spark, "sql_fahrenheit", "value DOUBLE", "DOUBLE", CELSIUS_TO_FAHRENHEIT_SQL_BODY)
    df.createOrReplaceTempView("temps")
    by_sql = spark.sql("SELECT py_fahrenheit(c) AS a, sql_fahrenheit(c) AS b FROM temps").collect()
    by_col = df.select(to_f("c").alias("a"), celsius_to_fahrenheit("c").alias("b")).collect()
    for (a1, b1), (a2, b2) in zip(by_sql, by_col):
        assert repr(a1) == repr(b1) == repr(a2) == repr(b2)
    assert by_col[0][1] == 68.0 and by_col[2][1] is None
