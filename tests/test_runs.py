"""Run states and resume points from stage events."""

from __future__ import annotations

import datetime as dt

from revlens.operators import runs

LOG = "run_id long, attempt int, stage string, status string, logged_at timestamp_ntz, message string"


def _t(m: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, 0, m)


def _log(spark):
    # Made-up stage events for the test.
    rows = [
        # run 1: failed attempt 1, attempt 2 saved (with one exact repeat)
        (1, 1, "load", "started", _t(1), None), (1, 1, "load", "failed", _t(2), "disk"),
        *[(1, 2, s, st, _t(10 + i), None) for i, (s, st) in enumerate(
            [(s, st) for s in runs.STAGES for st in ("started", "ok")])],
        (1, 2, "save", "ok", _t(19), None),
        # run 2: stopped silently inside charts
        (2, 1, "load", "started", _t(1), None), (2, 1, "load", "ok", _t(2), None),
        (2, 1, "analyze", "started", _t(3), None), (2, 1, "analyze", "ok", _t(4), None),
        (2, 1, "charts", "started", _t(5), None),
        # run 3: failed in report on its last attempt
        (3, 1, "load", "started", _t(1), None), (3, 1, "load", "ok", _t(2), None),
        (3, 1, "analyze", "started", _t(3), None), (3, 1, "analyze", "failed", _t(4), "oom"),
    ]
    return spark.createDataFrame(rows, LOG)


def _runs(spark):
    return spark.createDataFrame([(1,), (2,), (3,), (4,)], "run_id long")


def test_run_status(spark):
    got = {r.run_id: (r.attempts, r.state, r.last_event_at) for r in runs.run_status(_runs(spark), _log(spark)).collect()}
    assert got == {1: (2, "done", _t(19)), 2: (1, "stopped", _t(5)), 3: (1, "failed", _t(4)),
                   4: (0, "never_started", None)}


def test_resume_points(spark):
    got = {r.run_id: (r.last_attempt, r.resume_stage, r.stopped_silently)
           for r in runs.resume_points(_runs(spark), _log(spark)).collect()}
    assert got == {2: (1, "charts", True), 3: (1, "analyze", False), 4: (None, "load", False)}
