"""Tests for histogram sort and shard assignment."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    create_documents_df,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from tillroll.llm.histogram_sort import histogram_sort, sort_key
from tillroll.llm.sharding import assign_shards
from tillroll.sources.scratch import create_local_dataframe


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_clustered_keys_get_exact_running_totals_and_balanced_partitions(spark):
    rng = random.Random(2)
    minor_keys = [
        rng.choice([rng.getrandbits(12), -rng.getrandbits(62)]) for _ in range(3000)
    ]
    keys = {
        (-1, -1),
        *((rng.choice([0, 0, 5, 2**40, -1]), minor) for minor in minor_keys),
    }
    rows = [
        (*key, rng.randint(1, 9))
        for key in sorted(
            keys, key=lambda key: [component % 2**64 for component in key]
        )
    ]
    df = create_local_dataframe(
        spark, rows, "major bigint, minor bigint, weight bigint"
    )
    actual = histogram_sort(
        df.select("*", sort_key(F.col("major"), F.col("minor"))), [0.01] * 6
    ).collect()

    running_totals = list(accumulate((weight for *_, weight in rows), initial=0))
    expected = [(*row, i, running_totals[i]) for i, row in enumerate(rows)]
    assert_same_rows(
        [(*row[:3], row.rows_before, row.weight_before) for row in actual], expected
    )
    for partition_id in range(7):
        assert sum(
            row.weight for row in actual if row.part == partition_id
        ) == pytest.approx(running_totals[-1] / 7, rel=0.02)


def test_splits_skewed_group_but_not_small_groups(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 20)) for _ in range(2000)]
    rows = list(
        enumerate(
            [*texts, *texts, *["the same old text, again and again and again"] * 2000]
        )
    )
    sharded_df = assign_shards(create_documents_df(spark, rows), 8, tolerance=0.01)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for text, size, shard in collect_rows(sharded_df.select("text", "size", "shard")):
        shard_sizes[shard] += size
        shards_by_text[text].add(shard)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.02
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        rows[-1][1]
    ]
    assert_contiguous_slots(collect_rows(sharded_df.select("shard", "slot")))


@pytest.mark.parametrize("repeated_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_shards_and_tasks(
    spark, repeated_id
):
    rng = random.Random(4)
    rows = [*enumerate(generate_text(rng, rng.randint(1, 12)) for _ in range(4000))]
    rows += [(repeated_id, "the same old row, again and again and again")] * 2000
    sharded_df = assign_shards(create_documents_df(spark, rows), 8, tolerance=0.01)
    actual = collect_rows(sharded_df.select("doc_id", "text", "size", "shard", "slot"))
    shard_sizes = Counter()
    for *_, size, shard, _ in actual:
        shard_sizes[shard] += size
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.02
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_contiguous_slots([row[3:] for row in actual])
    assert max_partition_fraction(sharded_df) < 1 / 5


def test_splitting_hot_keys_preserves_sort_order(spark):
    minor = F.expr("CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN 256L ELSE id END").alias(
        "minor"
    )
    df = spark.range(3000).select(minor, (F.col("id") % 7 + 1).alias("weight"))
    actual = histogram_sort(
        df.select("*", sort_key(F.lit(0), F.col("minor"))), [0.02] * 9
    ).collect()

    actual.sort(key=lambda row: row.rows_before)
    running_totals = list(accumulate((row.weight for row in actual), initial=0))
    assert [row.minor for row in actual] == sorted(row.minor for row in actual)
    assert [(row.rows_before, row.weight_before) for row in actual] == list(
        enumerate(running_totals[:3000])
    )
    for partition_id in range(10):
        assert sum(
            row.weight for row in actual if row.part == partition_id
        ) == pytest.approx(running_totals[-1] / 10, rel=0.04)


def test_zero_tolerance_does_not_split_groups_smaller_than_largest_document(spark):
    rows = list(enumerate([*(f"text {i}" for i in range(300))] * 3 + ["x" * 40]))
    sharded_df = assign_shards(create_documents_df(spark, rows), 16, tolerance=0)
    assert sharded_df.select("text", "shard").distinct().count() == 301
    shard_sizes = [
        size for _, size in collect_rows(sharded_df.groupBy("shard").sum("size"))
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 16] * 16, abs=41)


def test_low_shard_count_still_sorts_in_parallel_with_one_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text"), 2
    )
    assert max_partition_fraction(sharded_df) < 1 / 5
    assert get_physical_plan(sharded_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_physical_plan(sharded_df)
    assert_contiguous_slots(collect_rows(sharded_df.select("shard", "slot")))


@pytest.mark.parametrize(
    "rows, shards",
    [(EDGE_CASE_ROWS, 16), (EDGE_CASE_ROWS[:1], 3), (EDGE_CASE_ROWS, 1), ([], 4)],
)
def test_every_row_gets_a_unique_shard_slot(spark, rows, shards):
    documents_df = with_clashing_columns(
        create_documents_df(spark, rows), "Size", "slot"
    )
    sharded_df = assign_shards(documents_df, shards)
    assert sharded_df.columns == [*documents_df.columns[:-2], "size", "shard", "slot"]
    expected = [(*row[:2], len((row[1] or "").encode()) + 1) for row in rows]
    assert_same_rows(sharded_df.select("doc_id", "text", "size"), expected)
    assignments = collect_rows(sharded_df.select("shard", "slot"))
    assert all(0 <= shard < shards for shard, _ in assignments)
    assert_contiguous_slots(assignments)
