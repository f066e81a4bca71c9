"""The latest row of each key, and how the work is spread."""

from __future__ import annotations

from churnlens.operators.cleaning import latest_per_key


def test_rows_are_dealt_out_evenly_before_they_are_sorted(spark):
    rows = spark.range(0, 4000, 1, 1).selectExpr("if(id % 2 = 0, 'often', cast(id as string)) AS key", "id AS at", "id * 2 AS value")
    latest = latest_per_key(rows, "key", ["at"], ["at", "value"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.index("REBALANCE_PARTITIONS_BY_COL") > plan.rindex("Aggregate")  # the lines of a plan go from last step to first
    found = {r.key: (r["at"], r.value) for r in latest.collect()}
    assert found == {"often": (3998, 7996)} | {str(k): (k, 2 * k) for k in range(1, 4000, 2)}
