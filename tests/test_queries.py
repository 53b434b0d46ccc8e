"""Compare each query with its equivalent SQL on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest

from tests.comparing import assert_tables_equal, run_sql
from tests.planning import (
    UNSCALABLE_PLAN_PATTERN,
    get_physical_plan,
    capture_write_plans,
)
from turnout.catalog import discover_queries
from turnout.equivalent_sql import list_statement_names

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Fixture names for each case's Spark session and data directory.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("hostile_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def plans(hostile_spark) -> Iterator[list[str]]:
    """Capture the physical plan of every query step run on the edge-case dataset."""
    with capture_write_plans(hostile_spark) as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def results(request, hostile_spark, plans) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected tests. The queries are small, so run concurrently."""

    def run_query(name, session, data_dir):
        result_df = QUERIES[name](session, data_dir)
        if session is hostile_spark:
            plans.append(get_physical_plan(result_df))
        return result_df.toArrow()

    selected_cases = (
        (test.callspec.params["name"], test.callspec.params["case"])
        for test in request.session.items
        if test.module is request.module and "case" in test.fixturenames
    )
    executor = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, case): executor.submit(
            run_query, name, *map(request.getfixturevalue, CASES[case])
        )
        for name, case in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, results, name, case):
    data_dir = request.getfixturevalue(CASES[case][1])
    expected = run_sql(name, data_dir)
    assert_tables_equal(results[name, case].result(), expected)
    assert expected.num_rows > 0 or case == "empty"


@pytest.mark.parametrize("case", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_only_when_expected(results, name, case):
    always_returns_rows = name in ("promotion_effect_model", "keep_reports_current")
    has_rows = results[name, case].result().num_rows > 0
    assert has_rows == (case == "awkward" or always_returns_rows)


def test_all_query_steps_have_scalable_plans(results, plans):
    wait(results.values())
    assert [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)] == []
