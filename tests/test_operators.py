"""Test the distributed operators against reference results on skewed and edge-case inputs."""

import re
from decimal import Decimal
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from holdfast.operators.components import connected_components
from holdfast.operators.logistic import fit_logistic
from holdfast.operators.ranking import dense_ranks, exact_percentiles
from holdfast.operators.skew import salted_join
from holdfast.operators.timelines import MaxValue, NearestValue, Timelines
from holdfast.operators.wildcards import add_masked_variants
from holdfast.sources.scratch import create_small_dataframe
from tests.support.compare import rows, sorted_rows

MAX_AMOUNT = Decimal("9999999999999999.99")


@pytest.mark.parametrize(
    ("how", "both_sides"),
    [
        ("inner", False),
        ("left", False),
        ("left_anti", False),
        ("inner", True),
        ("left", True),
    ],
)
def test_salted_join_matches_unsalted_join(spark, how, both_sides):
    def make_df(column: str, row_counts: dict):
        keys = [key for key, count in row_counts.items() for _ in range(count)]
        df = create_small_dataframe(
            spark, list(zip(keys, range(len(keys)))), f"key int, {column} int"
        )
        return df.repartition(3, column)

    left_df = make_df("a", {None: 50, 1: 60, 2: 2, 3: 45, 4: 70, 5: 1, 6: 2})
    right_df = make_df("b", {None: 50, 1: 2, 2: 60, 3: 45, 6: 2, 7: 70})
    salted_df = salted_join(left_df, right_df, "key", how, both_sides=both_sides)
    assert sorted_rows(salted_df) == sorted_rows(left_df.join(right_df, "key", how))


def test_timeline_lookups_span_the_slices_of_a_hot_key(spark):
    rng = Random(0)
    # The second customer has enough rows to exceed Spark's in-memory window buffer threshold.
    values_by_customer = {
        customer_id: [
            rng.randrange(999) if rng.random() < fill_rate else None for _ in range(n)
        ]
        for customer_id, n, fill_rate in [
            (1, 9_000, 0.0003),
            (2, 40_000, 0.001),
            (3, 9, 0.5),
        ]
    }
    events = [
        (key, *event)
        for key, values in values_by_customer.items()
        for event in enumerate(values)
    ]
    df = create_small_dataframe(
        spark, events + events[:50], "customer_id bigint, place int, value int"
    )
    timelines = Timelines.of(df, order=["place"])
    result = timelines.look(
        previous=NearestValue("value", "before"),
        following=NearestValue("value", "after"),
        past_peak=MaxValue("value", "before"),
        future_peak=MaxValue("value", "after"),
    )

    non_null = [event for event in events if event[2] is not None]
    expected = []
    for key, position, value in events:
        before = [
            val for k, pos, val in reversed(non_null) if k == key and pos < position
        ]
        after = [val for k, pos, val in non_null if k == key and pos > position]
        nearest = (next(iter(frame), None) for frame in (before, after))
        max_values = (max(frame, default=None) for frame in (before, after))
        expected.append((key, position, value, *nearest, *max_values))
    assert sorted_rows(timelines.busy.select("customer_id").distinct()) == [(1,), (2,)]
    assert sorted_rows(result.events()) == expected


@pytest.fixture(scope="module")
def amounts() -> list[tuple]:
    """Return (group, amount, weight) rows with a dense bucket, many zeros and decimal limits."""
    rng = Random(1)
    cents = [rng.randrange(10**7, 10**7 + 300) for _ in range(300)] + [0] * 200
    cents += [rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 17)) for _ in range(300)]
    values = [Decimal(cent) / 100 for cent in cents]
    records = [(rng.choice([None, 0, 1]), value, rng.randint(1, 3)) for value in values]
    return [*records, (2, MAX_AMOUNT, 1), (2, -MAX_AMOUNT, 1), (3, Decimal(5), 1)]


def test_percentiles_are_exact(spark, amounts):
    percents = {f"p{percent}": percent for percent in (0, 1, 25, 50, 67, 99, 100)}
    df = create_small_dataframe(
        spark, amounts, "team int, amount decimal(18,2), weight bigint"
    )
    actual = rows(exact_percentiles(df, ["team"], "amount", "weight", percents))
    assert len(actual) == 5
    for team, *percentiles in actual:
        sorted_values = sorted(
            value for key, value, n in amounts if key == team for _ in range(n)
        )
        for percent, percentile in zip(percents.values(), percentiles):
            index, remainder = divmod(percent * (len(sorted_values) - 1), 100)
            lower = sorted_values[index]
            upper = sorted_values[index + bool(remainder)]
            assert percentile == lower + (upper - lower) * remainder / 100


def test_dense_ranks_are_consecutive_across_buckets(spark, amounts):
    def rank_descending(values) -> dict:
        return {
            value: rank for rank, value in enumerate(sorted(set(values))[::-1], start=1)
        }

    global_ranks = rank_descending(value for _, value, _ in amounts)
    expected = {
        (team, value, global_ranks[value], rank)
        for team in (None, 0, 1, 2, 3)
        for value, rank in rank_descending(
            value for key, value, _ in amounts if key == team
        ).items()
    }
    df = create_small_dataframe(
        spark, amounts, "team int, amount decimal(18,2), weight bigint"
    )
    actual = rows(dense_ranks(df, "team", "amount"))
    assert len(actual) == len(expected) and set(actual) == expected


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path_nodes = Random(2).sample(range(100), 100)
    star_edges = [(5_000, leaf) for leaf in range(1_000, 3_000)]
    edges_df = create_small_dataframe(
        spark,
        [*pairwise(path_nodes), *star_edges, *star_edges, (-1, -1)],
        "a bigint, b bigint",
    )
    expected = [(node, 0) for node in range(100)]
    expected += [(node, 1_000) for node in (*range(1_000, 3_000), 5_000)]
    assert sorted_rows(connected_components(edges_df, "a", "b")) == expected


def test_masked_variants_find_each_match_once_for_all_wildcard_positions(spark):
    def generate_words(alphabet: str) -> list[str]:
        return [
            "".join(word)
            for length in range(5)
            for word in product(alphabet, repeat=length)
        ]

    def make_df(values: list[str]):
        return create_small_dataframe(
            spark, [(value,) for value in values], "word string"
        )

    texts = generate_words("a\U00020bb7")
    patterns = [word for word in generate_words("a\U00020bb7?") if "?" in word]
    variants = rows(add_masked_variants(make_df(texts), make_df(patterns), "word"))
    assert sorted(variant for variant in variants if variant[1] in patterns) == sorted(
        (text, pattern)
        for text, pattern in product(texts, patterns)
        if re.fullmatch(pattern.replace("?", "."), text)
    )


def test_logistic_regression_recovers_contingency_table_odds(spark):
    observations = [(1, 0)] * 1 + [(0, 0)] * 4 + [(1, 1)] * 6 + [(0, 1)] * 2
    coefficients = fit_logistic(
        create_small_dataframe(spark, observations, "y int, x int"), "y", ["x"]
    )
    assert np.exp(coefficients) == pytest.approx([12, 0.25], rel=1e-9)


@pytest.mark.parametrize(
    "observations",
    [
        [],
        [(0, -1, 1), (0, -2, 0), (1, 1, 1), (1, 2, 0)],
        [(0, 0, 0), (1, 0, 0), (0, 0, 1), (1, 0, 1), (1, 1, 0)],
        [(0, 1, 2), (1, 1, 2), (0, 2, 4), (1, 2, 4), (1, 3, 6)],
        [(1, 1, 0), (1, 2, 1), (1, 3, 5)],
    ],
    ids=["no rows", "separated", "nearly separated", "collinear", "one outcome"],
)
def test_logistic_regression_returns_none_without_unique_finite_solution(
    spark, observations
):
    df = create_small_dataframe(spark, observations, "y int, a int, b int")
    assert fit_logistic(df, "y", ["a", "b"]) is None
