"""Test every query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from erario.queries import catalog, statements
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    create_raw_folder,
    recorded_plans,
    get_sorted_rows,
    run_duckdb_query,
)

QUERIES = catalog.discover_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def folders(sample_tables, odd_dir, tmp_path_factory) -> dict[str, str]:
    agency = {"watch_id": 1, "tipo": "orgao", "termo": "1"}
    return {
        "sample": str(sample_tables / "sf0.01"),
        "odd": odd_dir,
        "empty": create_raw_folder(
            tmp_path_factory.mktemp("empty"), watchlist=[agency]
        ),
    }


@pytest.fixture(scope="module")
def inner_plans():
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, inner_plans):
    """Yield a (result, plan) future per selected case. Cases run concurrently as small jobs leave most cores idle."""

    def run_query(tables: str, name: str):
        result = QUERIES[name](spark, folders[tables])
        return result.toArrow(), get_physical_plan(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query(outcomes, folders, tables, name):
    result, plan = outcomes[tables, name].result()

    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if tables == "sample":
        assert result.num_rows > 0
    if name == "approx_similar_deputies":
        approx = set(get_sorted_rows(result))
        exact = set(
            get_sorted_rows(run_duckdb_query("all_similar_deputies", folders[tables]))
        )
        high_similarity_pairs = {pair for pair in exact if pair[-1] >= 0.6}
        assert approx <= exact and len(high_similarity_pairs - approx) <= max(
            1, 0.1 * len(high_similarity_pairs)
        )
    elif statements.has_sql(name):
        assert_tables_equal(result, run_duckdb_query(name, folders[tables]))


def test_intermediate_plans_have_no_cross_joins_or_python_udfs(outcomes, inner_plans):
    wait(outcomes.values())
    assert not [
        plan
        for plan in inner_plans
        for operator in UNSCALABLE_OPERATORS
        if operator in plan
    ]
