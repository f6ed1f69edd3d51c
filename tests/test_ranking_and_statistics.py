"""Check ranks, running aggregates and statistics across multiple partitions against plain Python and NumPy."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tillroll.operators import ranking, statistics
from tillroll.sources.scratch import create_local_dataframe

pytestmark = pytest.mark.usefixtures("spread_out")

RNG = random.Random(11)
ROWS = [
    (
        key,
        RNG.choice(["big", "big", "big", "small", None]),
        RNG.choice([2.5, RNG.gauss(0, 50), RNG.randint(0, 9)]),
    )
    for key in range(600)
]
VALUES = np.array([value for _, _, value in ROWS], dtype=float)


@pytest.fixture
def rows(spark):
    return create_local_dataframe(
        spark, ROWS, "key int, kind string, value double"
    ).repartition(5)


def test_global_rank_follows_sort_order(rows):
    ranked_df = ranking.with_rank(rows, "rank", [F.desc("value"), "key"])
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert_same_rows(
        ranked_df.select("rank", "key"),
        enumerate((key for key, *_ in sorted_rows), start=1),
    )


def test_ranks_within_each_group_including_null_group(rows):
    groups = [
        [key for key, kind, _ in ROWS if kind == group_key]
        for group_key in ("big", "small", None)
    ]
    expected = [pair for keys in groups for pair in enumerate(keys, start=1)]
    assert_same_rows(
        ranking.with_rank_per_group(rows, "rank", ["kind"], ["key"]).select(
            "rank", "key"
        ),
        expected,
    )
    top_n_df = ranking.top_n_per_group(rows, ["kind"], ["key"], 3)
    assert_same_rows(
        top_n_df.select("rank", "key"), [pair for pair in expected if pair[0] <= 3]
    )


@pytest.mark.parametrize("combine, step", [(F.sum, float.__add__), (F.max, max)])
def test_running_aggregates_carry_across_range_partitions(rows, combine, step):
    result_df = ranking.with_preceding_aggregate(
        rows, "before", combine, "value", ["key"]
    )
    assert_same_rows(
        result_df.select("key", "before"),
        enumerate([None, *accumulate(VALUES[:-1].tolist(), step)]),
    )


def test_quantile_interpolation_matches_numpy(rows):
    percentiles = [0, 1, 25, 33, 50, 85, 99, 100]
    result_df = statistics.quantiles(
        statistics.value_counts(rows, ["value"]), percentiles
    )
    assert_same_rows(
        result_df.select("pct", "quantile"),
        zip(percentiles, np.percentile(VALUES, percentiles).tolist()),
    )


def test_describe_handles_constant_single_value_and_all_null_columns(rows):
    columns = {
        "value": "value",
        "far_off": "value + 1e9",
        "same": "0.1",
        "one": "if(key = 1, 4, NULL)",
        "none": "NULL",
    }

    def compute_summary(values: np.ndarray) -> list:
        stats = [
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ]
        return [len(values), *map(float, stats)]

    assert_same_rows(
        statistics.describe(statistics.value_counts(rows, columns), list(columns)),
        [
            ("value", *compute_summary(VALUES)),
            ("far_off", *compute_summary(VALUES + 1e9)),
            ("same", 600, 0.1, 0.0, *[0.1] * 5),
            ("one", 1, 4.0, None, *[4.0] * 5),
            ("none", 0, *[None] * 7),
        ],
    )


def test_histogram_bins_match_numpy(rows):
    histogram_df = statistics.histogram(
        statistics.value_counts(rows, {"value": "value", "same": "3"}), 20
    )
    expected = []
    for measure, values in (("value", VALUES), ("same", [3] * len(ROWS))):
        counts, edges = (array.tolist() for array in np.histogram(values, 20))
        expected += [
            (measure, index, *edges[index : index + 2], count)
            for index, count in enumerate(counts)
        ]
    assert_same_rows(histogram_df, expected)


def test_correlations_exclude_non_finite_values_pairwise(rows):
    df = rows.selectExpr(
        "key", "if(key < 100, double('inf'), value) AS value", "1 AS same"
    )
    actual = {
        (a, b): stats
        for a, b, *stats in collect_rows(statistics.correlations(df, df.columns))
    }
    expected = np.corrcoef(np.arange(100, 600), VALUES[100:])[0, 1]
    assert (
        actual["key", "value"]
        == actual["value", "key"]
        == [500, pytest.approx(expected)]
    )
    assert actual["key", "key"] == [600, pytest.approx(1)]
    assert actual["key", "same"] == [600, None]
