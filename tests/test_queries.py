"""Compare every query that has reference SQL against DuckDB on several datasets."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tablewright.queries import client_logs, monitoring, runs
from tablewright.queries.catalog import all_queries, get_topic_queries
from tablewright.settings import (
    MAX_BROADCAST_KEYS,
    MAX_GROUP_ROWS,
    ROWS_PER_FILE,
    WAVE_ROWS_PER_CORE,
)
from tests.support.expected import assert_same_rows, run_sql, get_reference_sql
from tests.support.tables import physical_plan, new_session

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
WINDOWED_QUERIES = [
    name
    for topic in (monitoring, runs, client_logs)
    for name in get_topic_queries(topic)
]

# Force large-table code paths on small inputs: many partitions and waves, and skewed groups.
LARGE_SCALE_SETTINGS = {
    ROWS_PER_FILE.name: "800",
    MAX_BROADCAST_KEYS.name: "0",
    WAVE_ROWS_PER_CORE.name: "1250",
    MAX_GROUP_ROWS.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "Pacific/Chatham"}

# Scenario name -> (dataset, session settings, queries).
SCENARIOS = {
    "realistic": ("realistic", {}, QUERIES),
    "awkward": ("awkward", {}, WINDOWED_QUERIES),
    "awkward_as_if_huge": ("awkward", LARGE_SCALE_SETTINGS | NON_UTC_SETTINGS, QUERIES),
    "empty": ("empty", {}, QUERIES),
}
CASES = [
    (scenario, name)
    for scenario in SCENARIOS
    for name in SCENARIOS[scenario][2]
    if name in QUERIES
]


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently; sequential small jobs would leave most cores idle."""
    sessions = {
        scenario: new_session(spark, settings)
        for scenario, (_, settings, _) in SCENARIOS.items()
    }

    def run_query(scenario: str, name: str):
        result_df = QUERIES[name](sessions[scenario], folders[SCENARIOS[scenario][0]])
        return result_df.toArrow(), physical_plan(result_df)

    items = [item for item in request.session.items if "results" in item.fixturenames]
    selected_cases = [
        (item.callspec.params["trial"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("trial", "name"), CASES)
def test_query_matches_reference_sql(results, folders, trial, name):
    actual, plan = results.pop((trial, name)).result()
    assert_same_rows(
        actual, run_sql(folders[SCENARIOS[trial][0]], get_reference_sql(QUERIES[name]))
    )
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
