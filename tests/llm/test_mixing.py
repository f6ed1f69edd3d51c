"""Tests that source mixing meets its targets, both overall and for every prefix of the schedule."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    COLUMNS,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    create_documents_df,
    nulls_last,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm.mixing import cycling_weights, plan_mix, schedule_slots
from tillroll.sources.scratch import create_local_dataframe

WEIGHTS = "source string, weight double"


def assert_on_target(report: list, rows: list[tuple]) -> None:
    """Check the report against cycling source weights (3, 1, 2), a 150% word budget and a two-epoch cap per source."""
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row[3]] += len(split_words(row[1]))
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(source_sizes, key=nulls_last))
    }
    targets, budget = {}, 1.5 * source_sizes.total()
    for source in sorted(
        source_sizes, key=lambda source: source_sizes[source] / weights[source]
    ):
        remaining_weight = sum(
            weight for other, weight in weights.items() if other not in targets
        )
        targets[source] = min(
            2.0 * source_sizes[source],
            (budget - sum(targets.values())) * weights[source] / remaining_weight,
        )

    expected = [
        (row[0], len(split_words(row[1])), source_sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    assert_same_rows([row[:4] for row in report], expected)
    for row in report:
        sampled_words[row.source] += row.taken
        full_epochs = round(row.target) // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None, None, "a"), (2, " ", None, None)], []]
)
def test_mix_meets_targets_for_edge_case_rows(spark, spread_out, rows):
    documents_df = with_clashing_columns(
        create_documents_df(spark, rows), "size", "slot"
    )
    mix = plan_mix(documents_df, cycling_weights(documents_df, (3, 1, 2)), 1.5, 2)
    report = mix.report().collect()
    mixed_df = mix.mixed_documents()
    assert_on_target(report, rows)
    assert mixed_df.columns == documents_df.columns
    mixed_rows = collect_rows(mixed_df.select(*COLUMNS))
    expected = [
        (row.doc_id, row.size)
        for row in report
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert set(mixed_rows) <= set(rows)
    assert_same_rows(
        [(row[0], len(split_words(row[1]))) for row in mixed_rows], expected
    )


def test_every_schedule_prefix_approximates_target_proportions(spark, spread_out):
    block_counts = {"large": 3000, "middle": 1234, None: 700, "tiny": 3}
    word_quotas = [(source, 10 * count - 3) for source, count in block_counts.items()]
    quotas_df = create_local_dataframe(
        spark, word_quotas, "source string, quota bigint"
    )
    running_counts = Counter()
    for _, source, rank in sorted(collect_rows(schedule_slots(quotas_df, 10))):
        running_counts[source] += 1
        assert rank == running_counts[source]
        assert all(
            abs(running_counts[name] - running_counts.total() * count / 4937) < 6
            for name, count in block_counts.items()
        )
    assert running_counts == block_counts


def test_blocks_are_full_and_order_depends_only_on_seed(spark):
    rng = random.Random(15)
    rows = [
        (doc_id, "w " * rng.randint(1, 80), None, "ab"[doc_id % 2])
        for doc_id in range(200)
    ]
    weights_df = create_local_dataframe(spark, [("a", 2.0), ("b", 1.0)], WEIGHTS)

    def collect_chunks(rows: list[tuple], num_partitions: int, seed: int) -> list:
        mix = plan_mix(
            create_documents_df(spark, rows, num_partitions),
            weights_df,
            1.2,
            3,
            block_words=50,
            seed=seed,
        )
        return sorted(mix.pieces.drop("row_number").collect())

    schedule = collect_chunks(rows, 2, 1)
    words_per_slot = Counter()
    last_slot_by_source = {}
    for chunk in schedule:
        assert chunk.offset == words_per_slot[chunk.slot]
        words_per_slot[chunk.slot] += chunk.length
        last_slot_by_source[chunk.source] = chunk.slot
    assert {
        slot for slot, num_words in words_per_slot.items() if num_words != 50
    } <= set(last_slot_by_source.values())
    doc_order = defaultdict(list)
    for chunk in schedule:
        doc_order[chunk.source, chunk.epoch].append(chunk.doc_id)
    assert doc_order["a", 0][:10] not in (
        doc_order["a", 1][:10],
        sorted(doc_order["a", 0])[:10],
    )
    assert collect_chunks(rows[::-1], 5, 1) == schedule != collect_chunks(rows, 2, 2)


def test_sources_with_zero_or_missing_weight_are_excluded_even_under_budget(spark):
    documents_df = create_documents_df(
        spark,
        [(doc_id, "a b c d", None, source) for doc_id, source in enumerate("abcd")],
    )
    weights_df = create_local_dataframe(
        spark, [("a", 1.0), ("b", 0.0), ("c", None), ("absent", 5.0)], WEIGHTS
    )
    report_df = plan_mix(documents_df, weights_df, max_epochs=2.5).report()
    assert_same_rows(
        report_df.select("source", "target", "taken"),
        [("a", 10.0, 10), *((source, 0.0, 0) for source in "bcd")],
    )
