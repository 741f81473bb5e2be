"""Edge-case tests for the offset audit, with hand-computed expected results."""

import pytest

from moodline.operators import audits
from tests.support import assert_rows_equal, at

NARROW, WIDE, LARGEST = 2**16, 2**40, 2**63 - 1

# Each case pairs a synthetic faulty log of (topic, offset, seconds) with its expected audit rows.
CASES = {
    "no records": ([], []),
    "copies that disagree count at their earliest time": (
        [
            ("a", 1, 9),
            ("a", 1, 2),
            ("a", 2, 5),
            ("a", 3, 8),
            ("a", 3, None),
            ("a", 3, 4),
        ],
        [("a", 3, 3, 1, 3, 0, 0, 1)],
    ),
    "a record without a time is compared with neither neighbour": (
        [("a", 1, 9), ("a", 2, None), ("a", 2, None), ("a", 3, 1)],
        [("a", 3, 1, 1, 3, 0, 0, 0)],
    ),
    "rows without an offset are one record": (
        [("a", None, 9), ("a", None, 8), ("a", 1, 1), ("a", 4, 2), ("b", None, 1)],
        [("a", 3, 1, 1, 4, 1, 1, 0), ("b", 1, 0, None, None, None, 0, 0)],
    ),
    "a missing topic is a key of its own": (
        [(None, 1, 5), (None, 1, 5), (None, 3, 4), ("", 2, 0)],
        [(None, 2, 1, 1, 3, 1, 1, 1), ("", 1, 0, 2, 2, 0, 0, 0)],
    ),
    "copies at the seams of ranges": (
        [
            ("a", n, s)
            for n, s in [(-1, 5), (0, 4), (NARROW - 1, 7), (NARROW, 6), (WIDE, 1)] * 2
        ],
        [("a", 5, 5, -1, WIDE, WIDE - 3, 2, 3)],
    ),
    "copies of the largest offset": (
        [("a", LARGEST, 0)] * 2,
        [("a", 1, 1, LARGEST, LARGEST, 0, 0, 0)],
    ),
}


@pytest.mark.parametrize("is_crowded", [False, True])
@pytest.mark.parametrize("case", CASES)
def test_offset_audit_handles_edge_cases_in_both_plans(
    spark, monkeypatch, case, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(audits, "_MAX_RANGE_ROWS", 0)
    log, expected = CASES[case]
    rows = [(topic, offset, None if s is None else at(s)) for topic, offset, s in log]
    records = spark.createDataFrame(
        rows, "topic string, msg_offset bigint, ts timestamp"
    )
    assert_rows_equal(audits.audit_offsets(records, ["topic"]), expected)
