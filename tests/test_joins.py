"""Tests for salted joins, size-checked broadcasts and containment joins."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    sum_plan_metric,
    get_physical_plan,
)
from tillroll.operators import containment, joins, scenarios
from tillroll.operators.id_ranges import filter_by_ids
from tillroll.sources.scratch import create_local_dataframe, stage


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and another sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    return spark.range(0, 240_000, 1, 24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id % 5) AS payload"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(900).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spread_out, lopsided, lookup, how):
    salted_df = joins.salted_join(lopsided, lookup, ["key"], how)
    plain_df = lopsided.join(lookup, "key", how)
    assert salted_df.columns == plain_df.columns
    assert_same_rows(
        salted_df.groupBy(*salted_df.columns).count(),
        plain_df.groupBy(*plain_df.columns).count().collect(),
    )


def test_salting_spreads_duplicates_and_null_keys_across_partitions(
    spread_out, lopsided, lookup
):
    assert max_partition_fraction(lopsided.join(lookup, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(joins.salted_join(lopsided, lookup, ["key"], "left"))
        < 1 / 4
    )


def test_only_hot_keys_are_salted(spark, lopsided, lookup):
    assert len(joins.find_hot_keys(lopsided, ["key"])) == 2
    uniform_df = spark.range(100_000).selectExpr("id % 1000 AS key")
    assert "_salt" not in get_physical_plan(
        joins.salted_join(uniform_df, lookup, ["key"])
    )


def test_all_hot_keys_are_salted_in_proportion_to_row_count(
    spark, spread_out, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 100,
            "spark.sql.adaptive.coalescePartitions.enabled": True,
        }
    )
    salt_counts = joins.find_hot_keys(
        spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 149) AS key"), ["key"]
    )
    assert (
        len(salt_counts) == 150
        and max(salt_counts.values()) > 500
        and sorted(salt_counts.values())[-2] < 10
    )


def test_subset_join_avoids_skew_when_all_sets_share_an_item(spark, spread_out):
    subsets_df = spark.range(50).selectExpr(
        "id AS part_id", "array_distinct(array(0L, id * 7)) AS part"
    )
    supersets_df = spark.range(20_000).selectExpr(
        "id AS whole_id", "array(0L, id + 1) AS whole"
    )
    joined_df = containment.join_subsets(subsets_df, "part", supersets_df, "whole")
    assert joined_df.count() == 20_049 and max_partition_fraction(joined_df) < 1 / 4


def test_revenue_projection_avoids_skew_with_few_scenarios(spark, spread_out):
    setting_exprs = (f"int(NULL) AS {name}" for name in scenarios.SCENARIO_DEFAULTS)
    scenarios_df = spark.range(24).selectExpr("id AS scenario_id", *setting_exprs)
    result_df = scenarios.project_revenue(
        spark.range(640).selectExpr("double(id) AS expected_revenue"), scenarios_df
    )
    assert (
        result_df.distinct().count() == result_df.count() == 24 * 640
        and max_partition_fraction(result_df) < 1 / 4
    )


def test_filter_by_ids_prunes_scan_for_clustered_ids_with_outliers(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    df = stage(spark.range(3_000_000))
    ids = [-5, 3, 1_234_567, *range(2_999_000, 3_000_500, 3), None]
    result_df = filter_by_ids(
        df, create_local_dataframe(spark, zip(ids), "id bigint"), "id"
    )
    assert sum_plan_metric(result_df, "Scan parquet", "numOutputRows") < 100_000
    assert_same_rows(
        result_df, [(row_id,) for row_id in ids[1:-1] if row_id < 3_000_000]
    )


@pytest.mark.parametrize(
    "wanted", [[], [7], [-(2**63), 0, 2**63 - 1], [n**3 for n in range(-200, 200)]]
)
def test_filter_by_ids_handles_any_id_distribution(spark, wanted):
    df = create_local_dataframe(spark, zip([*wanted, *wanted, 5, None]), "id bigint")
    assert_same_rows(
        filter_by_ids(
            df, create_local_dataframe(spark, zip(wanted), "id bigint"), "id"
        ),
        zip(wanted * 2),
    )


def test_only_tables_within_size_limit_are_broadcast(
    spread_out, configure, lopsided, lookup
):
    staged_df = stage(lookup)
    for limit, strategy in ((2**20, "BroadcastHashJoin"), (100, "SortMergeJoin")):
        configure({joins.BROADCAST_LIMIT_SETTING: limit})
        assert strategy in get_physical_plan(
            lopsided.join(joins.broadcast_if_small(staged_df), "key")
        )


def test_subset_join_matches_brute_force(spark, spread_out):
    rng = random.Random(3)

    def generate_set_rows(count: int, max_size: int) -> list[tuple]:
        samples = (
            rng.choices(range(12), [9, *[1] * 11], k=rng.randint(1, max_size))
            for _ in range(count)
        )
        return [
            (set_id, set_id % 2, list(set(elements)))
            for set_id, elements in enumerate(samples)
        ]

    subsets = generate_set_rows(120, 5)
    supersets = [
        *generate_set_rows(80, 14),
        (80, 0, []),
        (81, 0, None),
        (82, 1, list(range(500))),
    ]
    joined_df = containment.join_subsets(
        create_local_dataframe(
            spark, subsets, "part_id int, shop int, part array<int>"
        ),
        "part",
        create_local_dataframe(
            spark, supersets, "whole_id int, shop int, whole array<int>"
        ),
        "whole",
        by=["shop"],
    )
    expected = [
        (sub[0], sup[0])
        for sub in subsets
        for sup in supersets
        if sub[1] == sup[1] and set(sub[2]) <= set(sup[2] or ())
    ]
    assert_same_rows(joined_df.select("part_id", "whole_id"), expected)


def test_substring_join_matches_brute_force(spark):
    texts = ["oat milk", "milk", "aaaaaa", "🌶 chips", ".*", ""]
    substrings = [
        "milk",
        "oat milk",
        "oat milks",
        "k",
        "aa",
        "aaaaa",
        "🌶",
        " c",
        ".",
        "o.t",
        "milt",
        "",
    ]
    joined_df = containment.join_substrings(
        create_local_dataframe(spark, zip(substrings), "part string"),
        "part",
        create_local_dataframe(spark, zip(texts), "whole string"),
        "whole",
    )
    assert_same_rows(
        joined_df,
        [
            (substring, text)
            for substring in substrings
            for text in texts
            if substring in text
        ],
    )
