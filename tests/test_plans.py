"""Physical plans stay on the JVM, never pair rows blindly, and limit duplicates map-side."""

import pytest

from salesmart.plans import jobs

JOBS = [jobs.stg_orders_job, jobs.fact_orders_job, jobs.fact_orders_as_of_job,
        jobs.churn_risk_by_segment_job, jobs.segment_mix_by_month_job,
        jobs.check_event_references_job, jobs.unmatched_order_references_job,
        jobs.orders_dropped_by_staging_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_staging_limits_each_key_before_the_shuffle(spark, small_root):
    plan = _plan(jobs.stg_orders_job(spark, small_root))
    assert plan.count("WindowGroupLimit") == 2
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
