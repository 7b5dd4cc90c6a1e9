"""Tests that every job with a SQL definition returns the same result as that query."""

import pytest

from cardsift.definitions import get_sql_definition
from cardsift.jobs import JOBS
from tests.support import assert_matches_sql, get_physical_plan, run_in_parallel

JOBS_WITH_SQL_DEFINITION = [
    name for name, job in JOBS.items() if get_sql_definition(job)
]
JOBS_REJECTING_EMPTY_INPUT = ["land_and_analyze"]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InArrow",
    "InPandas",
]


@pytest.fixture(scope="module")
def written_plans(spark, tables, awkward_dir):
    """Capture the physical plan of every DataFrame written while the jobs run on the edge-case tables."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        if tables == awkward_dir:
            patch.setattr(df_class, "write", property(write_spy))
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, tables, written_plans):
    def run_job(name):
        result_df = JOBS[name](spark, tables)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_jobs = {
        item.callspec.params.get("name")
        for item in request.session.items
        if item.module is request.module
    }
    return run_in_parallel(
        run_job, [name for name in JOBS_WITH_SQL_DEFINITION if name in selected_jobs]
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_its_definition(runs, tables, empty_dir, name):
    if tables == empty_dir and name in JOBS_REJECTING_EMPTY_INPUT:
        assert isinstance(runs[name].exception(), FileNotFoundError)
        return
    result_table, plan = runs[name].result()
    assert_matches_sql(result_table, get_sql_definition(JOBS[name]), tables)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_write_plans_contain_no_unscalable_operators(runs, written_plans):
    assert not [
        plan
        for plan in written_plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ]
