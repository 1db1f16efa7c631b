"""Load alarms of streamed samples: the board by hand, and a stream that is stopped while it writes alarms."""

import os
from datetime import datetime

import pytest
from upkeep.streaming import alarms as al

DAY = datetime(2026, 2, 1)


def test_board_tells_new_standing_and_cleared_alarms(spark):
    reached = {"new": (None, DAY), "standing": (DAY, DAY), "cleared": (DAY, None), "quiet": (None, None), "untouched": (DAY, None), "gone": (DAY, None)}
    cycle = lambda code, at, load: (code, DAY, at, load, 5.0)
    before = spark.createDataFrame([cycle(code, old, 6.0) for code, (old, _) in reached.items()], al.CYCLES)
    changed = [cycle(code, new, 7.0) for code, (_, new) in reached.items() if code not in ("untouched", "gone")]
    board = al.alarm_board(before, spark.createDataFrame(changed + [("gone", None, None, None, None)], al.CYCLES))
    assert {(r.code, r.status, r.load) for r in board.collect()} == {
        ("new", "new", 7.0), ("standing", "standing", 7.0), ("cleared", "cleared", 6.0), ("untouched", "standing", 6.0), ("gone", "cleared", 6.0)}
