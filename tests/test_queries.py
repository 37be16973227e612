"""Check each query's plan, and its rows against reference SQL, on recorded, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fillscope.queries.catalogue import QUERIES
from tests.comparing import REFERENCE_SQL, assert_matches_sql, get_physical_plan

_UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)

# Planning dominates the runtime of small queries, so run several concurrently.
_CONCURRENT_QUERIES = 6


def _check_query(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert not _UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, REFERENCE_SQL[name], folder)
    else:
        result_df.write.format("noop").mode("append").save()


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def checks(request, spark):
    """Submit a check for each selected query on one dataset and yield the futures by query name."""
    if request.param == "recorded":
        folder = request.getfixturevalue("data_root") / "sf0.001"
    else:
        folder = request.getfixturevalue(f"{request.param}_folder")
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
        and item.callspec.params["checks"] == request.param
    ]
    with ThreadPoolExecutor(_CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(_check_query, spark, name, str(folder))
            for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
