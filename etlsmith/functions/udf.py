"""Registering functions for column and SQL use.

A function given as a SQL expression is registered as a SQL function and
runs inside the JVM like any built-in.  A Python callable is registered as an
Arrow-batched Python UDF, the slow path, for logic SQL cannot express.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def register_sql_function(
    spark: SparkSession, name: str, params: str, return_type: str, body: str
) -> None:
    """``CREATE TEMPORARY FUNCTION name(params) RETURNS return_type RETURN body``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`({params}) RETURNS {return_type} RETURN {body}"
    )


def register_python_function(
    spark: SparkSession, name: str, fn: Callable, return_type: DataType | str = "string"
) -> Callable[..., Column]:
    """Register ``fn`` for SQL under ``name``; the returned callable also works on columns."""
    return spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def apply_function(fn: Callable, return_type: DataType | str = "string") -> Callable[..., Column]:
    """Wrap a Python function as an Arrow-batched column function."""
    return F.udf(fn, return_type, useArrow=True)
