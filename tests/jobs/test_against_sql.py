"""Every job with a reference SQL query must return the same result as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from capweave.plans.catalog import get_all_jobs, list_sql_jobs
from capweave.session import session_settings
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SETTINGS = {
    "sample": {},
    "awkward": {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "America/New_York"},
}


def compare(spark, name, source_dir, settings):
    with session_settings(spark, settings):
        result = get_all_jobs()[name](spark, source_dir)
        plan = get_physical_plan(result)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result, name, connect_duckdb(source_dir))


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    source_dirs = {"sample": small_dir, "awkward": awkward_dir}
    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare, spark.newSession(), name, source_dirs[tables], SETTINGS[tables]
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_jobs())
@pytest.mark.parametrize("tables", SETTINGS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
