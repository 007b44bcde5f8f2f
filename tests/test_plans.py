"""Physical plans: no Python evaluation or nested-loop join in the batch jobs, filters reach the scan."""

import pytest

from courierflow.plans import fleet, status, windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    fleet.position_status_join, fleet.courier_table, fleet.free_couriers, fleet.free_courier_changes,
    status.status_lookup, status.enrich_positions,
    windows.distinct_free_hopping, fleet.late_join_records,
])
def test_no_python_or_nested_loop(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_typed_stream_filter_is_pushed_to_the_scan(spark, data_dir):
    df = fleet.position_stream(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ok), EqualTo(ok,true)]" in plan
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]
