"""Compare each query row by row against its reference SQL definition, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopmill.queries.catalog import all_queries
from hoopmill.queries.definitions import load_definition, has_definition
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_DEFINITION = [name for name in QUERIES if has_definition(name)]
QUERIES_WITHOUT_DEFINITION = [name for name in QUERIES if not has_definition(name)]

# These queries use a different code path for groups too large for a single task.
SIZE_DEPENDENT_QUERIES = (
    "calculate_team_stats",
    "team_rolling_box_stats",
    "build_team_form_table",
    "incremental_team_stats",
    "back_to_back_splits",
    "team_win_streaks",
    "team_strength_ratings",
    "score_corrections",
    "playoff_rounds",
    "series_comebacks",
    "player_directory",
    "upsetting_teams",
    "run_gate_audit",
)


def compare(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_definition(name), data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(compare, spark, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "bare_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_definition_with_oversized_groups(spark, awkward_dir, name):
    compare(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_DEFINITION)
def test_query_without_definition_returns_no_rows_for_empty_input(
    spark, bare_dir, name
):
    assert QUERIES[name](spark, bare_dir).collect() == []
