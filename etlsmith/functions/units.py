"""Unit conversion as a plain column expression, so it stays in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def celsius_to_fahrenheit(c: Column | str) -> Column:
    """``c * 9.0 / 5.0 + 32.0`` in double precision, in that order; NULL and NaN pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


# SQL body of the same conversion, for registering it as a SQL function.
CELSIUS_TO_FAHRENHEIT_SQL_BODY = "value * 9.0D / 5.0D + 32.0D"
