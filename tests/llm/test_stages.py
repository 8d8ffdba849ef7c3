"""What workers keep between tasks."""

import pyarrow as pa

from etlsmith.llm import stages
from etlsmith.llm.quality import measured


def test_a_worker_keeps_one_thing_until_the_next_step():
    made = []
    make = lambda name: lambda: made.append(name) or [name]
    first = stages.kept("a", make("a"))
    assert stages.kept("a", make("a")) is first and made == ["a"]
    assert stages.kept("b", make("b")) == ["b"] and list(stages._kept) == ["b"]
    measured.func(pa.array(["some words"]))
    assert not stages._kept
