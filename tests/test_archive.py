"""The message archive: copies in one batch, in later batches and after restarts.  All messages are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from etlsmith.streaming.archive import OffsetRanges

DAY = dt.datetime(2024, 1, 5, 23, 59, 58)


@given(st.lists(st.lists(st.integers(-5, 60), max_size=12), max_size=8))
def test_ranges_hold_what_was_added(batches):
    ranges, held = OffsetRanges(), set()
    for batch in batches:
        offsets = np.array(sorted(set(batch)), np.int64)
        assert ranges.holds(offsets).tolist() == [x in held for x in offsets.tolist()]
        ranges.add(offsets[~ranges.holds(offsets)])
        held |= set(batch)
        assert [x for a, b in zip(ranges.firsts, ranges.lasts) for x in range(a, b + 1)] == sorted(held)
        assert (ranges.firsts[1:] > ranges.lasts[:-1] + 1).all()


def message(partition, offset, topic="people", payload="{}", late=0):
    return partition, offset, topic, None, payload, DAY + dt.timedelta(seconds=offset % 7 - late)
