"""The email rules against straightforward Python versions, on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from etlsmith.functions.emails import prefix_ok, strict_ok, symbols_ok

ALPHABET = "ab.Z9_-@#\"`?{}+ é\n"
PREFIX = re.compile(r'"?[A-Za-z0-9`.?{}_-]+@[A-Za-z0-9_]+\.[A-Za-z0-9_]+')
STRICT = re.compile(r"[_a-z0-9-]+(\.[_a-z0-9-]+)*@[a-z0-9-]+(\.[a-z0-9-]+)*(\.[a-z]{2,4})")


def python_rules(e: str) -> tuple[bool, bool, bool]:
    symbols = not ("@@" in e or "#" in e or "@" not in e)
    prefix = PREFIX.match(e) is not None
    lowered = e.lower()
    strict = lowered.isascii() and STRICT.fullmatch(lowered) is not None
    return symbols, prefix, strict


emails = st.lists(
    st.one_of(
        st.text(alphabet=ALPHABET, max_size=24),
        st.builds(lambda a, b, c: f"{a}@{b}.{c}", st.text(alphabet=ALPHABET, min_size=1, max_size=8),
                  st.text(alphabet="abz9-.", min_size=1, max_size=8), st.text(alphabet="abcZ", min_size=1, max_size=5)),
    ),
    min_size=50, max_size=200,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=emails)
def test_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "e string")
    got = [tuple(r[1:]) for r in df.select("e", symbols_ok("e"), prefix_ok("e"), strict_ok("e")).collect()]
    assert got == [python_rules(v) for v in values]
