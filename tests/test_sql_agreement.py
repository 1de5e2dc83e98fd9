"""Check that each job with an equivalent SQL query returns the same result as that query."""

import pytest

from milepost import crosscheck
from milepost.catalog import jobs
from milepost.session import run_concurrently
from tests.helpers import (
    assert_same_table,
    physical_plan,
    run_params_concurrently,
    run_sql,
    written_frames,
)

JOBS = jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in crosscheck.sql_files()]
SKEWED_JOIN_JOBS = [
    "bridge_task_list",
    "crm_extract_deals",
    "customer_journey_summary",
    "customer_link_audit",
    "cycle_times_by_cohort",
    "deal_milestone_attribution",
    "gold_fact_milestones",
    "journey_status_backfill",
    "milestone_step_durations",
    "paging_stop_audit",
    "stalled_implementations",
]


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir, odd_dir, empty_dir, request):
    """Run each job on each dataset and return the results, plus every DataFrame the jobs returned or wrote."""

    def run_job(name):
        results = {
            data_dir: JOBS[name](spark, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        }
        captured_dfs.extend(results.values())
        return {data_dir: df.toArrow() for data_dir, df in results.items()}

    with written_frames() as captured_dfs:
        return (
            run_params_concurrently(request, test_job_agrees_with_sql, run_job),
            captured_dfs,
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_agrees_with_sql(outcomes, name):
    futures, _ = outcomes
    for data_dir, actual in futures[name].result().items():
        assert_same_table(
            actual, run_sql(crosscheck.build_sql_statement(name), data_dir)
        )


def test_physical_plans_avoid_slow_operators(spark, outcomes):
    _, captured_dfs = outcomes
    for plan in run_concurrently(spark, physical_plan, captured_dfs):
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert slow_operator not in plan


@pytest.mark.parametrize("name", SKEWED_JOIN_JOBS)
def test_job_agrees_with_sql_with_skew_handling(spark, odd_dir, as_if_large, name):
    assert_same_table(
        JOBS[name](spark, odd_dir),
        run_sql(crosscheck.build_sql_statement(name), odd_dir),
    )
