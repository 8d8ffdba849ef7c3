"""Name rules: account principals and initials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_principal(first: Column | str, last: Column | str, realm: str = "HADOOP.COM") -> Column:
    """Lower-cased first three characters of ``first``, lower-cased ``last``, ``@`` and the realm.

    NULL when either name is NULL (``concat`` propagates NULL).
    """
    return F.concat(
        F.lower(F.substring(_col(first), 1, 3)), F.lower(_col(last)), F.lit("@" + realm)
    )


def initial(c: Column | str) -> Column:
    """First code point of the text; empty for empty text, NULL for NULL."""
    return F.substring(_col(c), 1, 1)
