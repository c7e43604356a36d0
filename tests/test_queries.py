"""Compare each built-in query against its DuckDB reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daymark.plans.catalog import discover_queries
from tests.comparison import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
SLOW_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Exchange SinglePartition",
)


@pytest.fixture(scope="module")
def inputs(spark, data_root, awkward_dir):
    """Map each dataset to its session and path. The edge-case dataset uses shuffle joins and a DST time zone."""
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/Chicago")
    return {
        "sample": (spark, str(data_root / "sf0.001")),
        "awkward": (edge_case_session, str(awkward_dir)),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Yield futures for the selected tests' rows and plans. Queries run concurrently as planning is single-threaded."""

    def run_query(name, tables):
        result_df = QUERIES_WITH_SQL[name](*inputs[tables])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_and_has_scalable_plan(
    results, inputs, name, tables
):
    _, data_dir = inputs[tables]
    rows, plan = results[name, tables].result()
    assert_same_rows(rows, run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), data_dir))
    assert not [node for node in SLOW_PLAN_NODES if node in plan]


def test_only_estimates_models_and_reload_lack_reference_sql():
    assert discover_queries().keys() - QUERIES_WITH_SQL.keys() == {
        "account_rhythm_clusters",
        "approx_active_accounts",
        "approx_season_top_accounts",
        "calendar_reload",
        "closure_rule_discovery",
        "daily_volume_forecast",
        "deadline_miss_model",
        "seasonal_profile_fit",
    }
