"""Network label from the first octet of an IPv4 address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_octet(c: Column | str) -> Column:
    """The trimmed address up to its first dot, as an int; NULL unless all digits."""
    head = F.substring_index(F.trim(_col(c)), ".", 1)
    return F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int"))


def network_label(
    c: Column | str,
    low: int = 190,
    high: int = 199,
    label: str = "BNZ",
    other: str = "others",
) -> Column:
    """``label`` when the first octet lies in ``[low, high]``, else ``other`` (NULL included)."""
    octet = first_octet(c)
    return F.when(octet.between(low, high), F.lit(label)).otherwise(F.lit(other))
