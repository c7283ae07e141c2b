"""Runs of purchases and approval rates on small tables with hand-worked results."""

import datetime as dt

import pytest

from ledgerlens.operators.runs import mark_runs


def test_a_run_over_midnight_keeps_its_start_and_events_move_once(spark):
    start = dt.datetime(2024, 3, 1, 20)
    events = [("a", start + dt.timedelta(minutes=50 * i), i) for i in range(40)] + [("a", start + dt.timedelta(days=5), 99)]
    marked = mark_runs(spark.createDataFrame(events, "owner string, at timestamp, id int"), "owner", "at", ["id"])
    rows = sorted((r.id, r.run_start, r.before and r.before.id) for r in marked.collect())
    assert rows == [(i, start, i - 1 if i else None) for i in range(40)] + [(99, start + dt.timedelta(days=5), None)]
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
