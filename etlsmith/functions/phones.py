"""Mobile number checks and repair.

The check is by length only: short or non-numeric text passes, NULL fails.
Repair cuts a number to ``max_len`` characters, keeping either end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_status(c: Column | str, max_len: int = 10) -> Column:
    """``'valid'`` when at most ``max_len`` characters, ``'invalid'`` otherwise or NULL."""
    return F.when(F.length(_col(c)) <= max_len, F.lit("valid")).otherwise(F.lit("invalid"))


def repair_phone(c: Column | str, max_len: int = 10, keep: str = "left") -> Column:
    """Cut to ``max_len`` characters.

    ``keep='left'`` keeps the first characters, which drops the last digit of a
    number with one digit too many; ``keep='right'`` keeps the last ones, which
    recovers a number that got an extra leading digit.
    """
    c = _col(c)
    if keep == "left":
        return F.left(c, F.lit(max_len))
    if keep == "right":
        return F.right(c, F.lit(max_len))
    raise ValueError(f"keep must be 'left' or 'right', not {keep!r}")


def ten_digits(c: Column | str) -> Column:
    """The last ten digits of a number of ten or eleven digits and nothing else; NULL otherwise."""
    return F.when(_col(c).rlike(r"^[0-9]{10,11}\z"), F.right(_col(c), F.lit(10)))
