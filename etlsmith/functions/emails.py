"""The three email rules used by the cleansing jobs.

They disagree on edge cases on purpose, so all three are kept:

* ``symbols``: a cheap screen; invalid when the text contains ``@@`` or ``#``
  or has no ``@``.
* ``prefix``:  the batch rule; a valid address must *start* the text, anything
  may follow.
* ``strict``:  the stream rule; the whole lower-cased text must be an address.

All three give NULL for a NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch rule: optional double quote, a local part of ASCII letters, digits or
# - . ` ? { } _, then '@', word characters, a dot, word characters.  Anchored at
# the start only, so any suffix passes.
PREFIX_PATTERN = r'^"?[A-Za-z0-9`.?{}_-]+@[A-Za-z0-9_]+\.[A-Za-z0-9_]+'

# Stream rule, applied to the lower-cased text: dot-separated runs of
# a-z 0-9 _ -, '@', dot-separated labels of a-z 0-9 -, then a dot and 2 to 4
# letters.  Anchored at both ends; '\z' is the true end of the text, so a
# trailing newline does not pass.
STRICT_PATTERN = r"^[_a-z0-9-]+(\.[_a-z0-9-]+)*@[a-z0-9-]+(\.[a-z0-9-]+)*(\.[a-z]{2,4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbols_ok(c: Column | str) -> Column:
    """False when the text has ``@@`` or ``#`` anywhere, or no ``@``."""
    c = _col(c)
    return ~(c.contains("@@") | c.contains("#") | ~c.contains("@"))


def prefix_ok(c: Column | str) -> Column:
    """True when a valid address starts the text (the batch rule)."""
    return _col(c).rlike(PREFIX_PATTERN)


def strict_ok(c: Column | str) -> Column:
    """True when the whole lower-cased text is a valid address (the stream rule)."""
    return F.lower(_col(c)).rlike(STRICT_PATTERN)


def email_domain(c: Column | str) -> Column:
    """Lower-cased text after the last ``@`` of the trimmed address; NULL without ``@``."""
    c = F.trim(_col(c))
    return F.when(c.contains("@"), F.lower(F.trim(F.substring_index(c, "@", -1))))
