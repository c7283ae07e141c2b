"""Profiles with hand-worked values."""

from ledgerlens.operators import profiling
from ledgerlens.plans import claims


def test_histogram_bins_follow_their_own_edges(spark):
    values = [float(v) for v in range(45)]
    rows = profiling.histogram(spark.createDataFrame([(v,) for v in values], "v double"), ["v"]).collect()
    assert len(rows) == 40 and sum(r["count"] for r in rows) == 45
    for r in rows:
        last = r.bin == 39
        assert r["count"] == sum(r.lo <= v and (v < r.hi or last) for v in values)


def test_mismatch_rate_reads_two_columns_without_a_join(spark, sf001):
    plan = claims.state_mismatch_rate(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") == 1
    physical = claims.state_mismatch_rate(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<state:string,incident_state:string>" in physical
