"""Compare skew-handling operators against plain Python on small random datasets."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, shiftright

from tablewright.operators import ordering, ranges
from tablewright.operators.chains import find_roots
from tablewright.operators.numbering import POSITION, number_rows
from tablewright.operators.ordering import Ordering
from tablewright.settings import MAX_GROUP_ROWS
from tests.support.tables import make_df, collect_rows, new_session

BOUNDARY_VALUES = [
    -(2**63),
    -(2**63) + 1,
    -(8**20),
    -1,
    0,
    8**20 - 1,
    8**20,
    2**63 - 2,
    2**63 - 1,
]


@pytest.fixture(scope="module")
def session(spark):
    """Disable shuffle partition coalescing so that even small inputs span many blocks."""
    return new_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Generate (group, step, value) rows. The hot key is null and has a long run of null values."""
    rng = random.Random(3)
    return [
        (
            rng.choice([None, None, None, "a", rng.choice("bcdefgh")]),
            step,
            None if 100 < step < 300 else rng.choice([None, *range(-3, 9)]),
        )
        for step in range(400)
    ]


@pytest.fixture(scope="module")
def rows(session, series):
    return make_df(session, "name string, step bigint, value bigint", series)


@pytest.fixture(
    params=[None, "name IS NULL", "true"], ids=["none hot", "one hot", "all hot"]
)
def hot(request, spark):
    return request.param and expr(request.param)


def test_window_functions_match_python_reference(rows, series, hot):
    value_col = col("value")
    window = Ordering(["name"], ["step"], hot)
    actual = window.running(
        window.recent(rows, "recent", value_col, 70),
        total=ordering.running_sum(value_col),
        highest=ordering.running_max(value_col, inclusive=False),
        latest=ordering.latest(value_col),
        previous=ordering.previous(value_col),
        following=ordering.following(value_col),
    ).collect()
    assert len(actual) == len(series)
    for row in actual:
        non_null = [
            (step, v) for name, step, v in series if name == row.name and v is not None
        ]
        preceding = [v for step, v in non_null if step < row.step]
        through_current = [v for step, v in non_null if step <= row.step]
        following = [v for step, v in non_null if step > row.step]
        assert (row.recent, row.total) == (preceding[-70:], sum(through_current))
        assert row.highest == max(preceding, default=None)
        assert (row.latest, row.previous) == (
            [None, *through_current][-1],
            [None, *preceding][-1],
        )
        assert row.following == [*following, None][0]


def test_ties_share_a_rank(rows, series, hot):
    ranked_df = Ordering(["name"], ordering.nulls_last("value"), hot).rank(
        rows, "place"
    )
    sort_keys = [(name, (value is None, value or 0)) for name, _, value in series]
    expected_ranks = [
        1 + sum(n == name and other < key for n, other in sort_keys)
        for name, key in sort_keys
    ]
    assert collect_rows(ranked_df, "step", "place") == list(enumerate(expected_ranks))


def test_only_groups_above_skew_threshold_are_split(spark):
    ids_df = new_session(spark, {MAX_GROUP_ROWS.name: "10"}).range(3000)
    uniform_df = ids_df.withColumn("name", shiftright("id", 5))
    skewed_df = ids_df.withColumn("name", greatest("id", lit(999)))
    assert Ordering.within(uniform_df, ["name"], ["id"]).hot is None
    assert (
        skewed_df.filter(Ordering.within(skewed_df, ["name"], ["id"]).hot).count()
        == 1000
    )


def test_row_numbers_are_consecutive_across_blocks(rows, series):
    numbered = number_rows(rows, ["value", "step"])
    sorted_rows = sorted(
        series, key=lambda row: (row[2] is not None, row[2] or 0, row[1])
    )
    expected = list(enumerate((step for _, step, _ in sorted_rows), start=1))
    assert len(numbered.rows_before) > 3
    assert collect_rows(numbered.rows, POSITION, "step") == expected
    boundary = numbered.rows_before[2]
    assert (
        collect_rows(numbered.between(boundary, boundary + 1), POSITION, "step")
        == expected[boundary - 1 :][:2]
    )


@pytest.mark.parametrize(
    "numbers", [range(-80, 600), BOUNDARY_VALUES], ids=["dense", "extreme"]
)
def test_range_joins_and_aggregates_match_python_reference(session, numbers):
    rng = random.Random(5)
    intervals = [
        (key, rng.choice(numbers), rng.choice([*numbers, None])) for key in range(60)
    ]
    points = [(rng.choice(numbers), rng.choice([None, *range(25)])) for _ in range(150)]
    intervals_df = make_df(session, "key bigint, lo bigint, hi bigint", intervals)
    points_df = make_df(session, "at bigint, value bigint", points)
    valid_intervals = [
        (key, lo, hi) for key, lo, hi in intervals if hi is not None and lo <= hi
    ]
    matches_by_key = {
        key: [(at, v) for at, v in points if lo <= at <= hi]
        for key, lo, hi in valid_intervals
    }

    pairs = sorted(
        (key, at) for key, matches in matches_by_key.items() for at, _ in matches
    )
    assert (
        collect_rows(ranges.join_points(intervals_df, points_df, []), "key", "at")
        == pairs
    )
    min_keys = {
        at: min((k for k, point in pairs if point == at), default=None)
        for at, _ in points
    }
    assert (
        dict(ranges.min_over_covering_ranges(intervals_df, points_df, "key").collect())
        == min_keys
    )
    counts_df = ranges.aggregate_points(
        intervals_df, points_df.withColumn("n", lit(1)), [], "key", n=F.sum
    )
    assert dict(counts_df.collect()) == {
        key: len(matches) for key, matches in matches_by_key.items() if matches
    }
    distinct_counts_df = ranges.count_distinct_values(
        intervals_df, points_df, [], "key", ["value"]
    )
    expected = {
        key: len({value for _, value in matches} - {None})
        for key, matches in matches_by_key.items()
    }
    assert dict(distinct_counts_df.collect()) == expected


def test_find_roots_handles_long_chains_and_cycles(session):
    chain = [(node, node - 1, node) for node in range(1, 70)]
    cycles = [(100, 100, 1), (101, 102, 1), (102, 103, 1), (103, 101, 1), (104, 101, 1)]
    edges_df = make_df(
        session, "node bigint, parent bigint, weight bigint", chain + cycles
    )
    assert collect_rows(
        find_roots(edges_df), "node", "root", "depth", "path_weight"
    ) == [
        *((node, 0, node, node * (node + 1) // 2) for node, _, _ in chain),
        *((node, None, None, None) for node, _, _ in cycles),
    ]
