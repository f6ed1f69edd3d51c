"""Tests for reviewing per-segment rules from the files written by the mining jobs."""

from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import assert_same_rows, read_export, collect_rows
from tillroll.plans import mining, rule_review
from tillroll.plans.segment_review import review_mined_segments
from tillroll.sources.files import MissingInputError


@pytest.fixture(scope="module")
def mined(spark, awkward_shop, tmp_path_factory) -> tuple[str, dict]:
    """Mine both labelings and return the output directory and the rules by labeling and segment, highest lift first."""
    rules_dir = str(tmp_path_factory.mktemp("mined"))
    rules_by_labeling = defaultdict(lambda: defaultdict(list))
    for labeling, job in (
        ("cluster", mining.rules_by_cluster),
        ("buyer_type", mining.rules_by_buyer_type),
    ):
        rows = collect_rows(
            job(spark, awkward_shop, rules_dir).drop("basket_count", "support_count")
        )
        for segment, *rule in sorted(
            rows, key=lambda row: (-row[5], -row[4], row[1], row[2])
        ):
            rules_by_labeling[labeling][str(segment)].append(rule)
    return rules_dir, rules_by_labeling


def rule_keys_by_segment(segments: dict) -> dict[str, set]:
    return {
        segment: {repr(rule[:2]) for rule in rules}
        for segment, rules in sorted(segments.items())
    }


def count_segment_overlaps(segments: dict) -> list[tuple]:
    rule_keys = rule_keys_by_segment(segments)
    return [
        (left, right, len(rule_keys[left] & rule_keys[right]))
        for left, right in combinations(rule_keys, 2)
    ]


def test_review_ranks_stored_rules_and_finds_segment_overlap(spark, mined, tmp_path):
    (rules_dir, rules_by_labeling), expected = mined, []
    for labeling, segments in rules_by_labeling.items():
        rule_keys = rule_keys_by_segment(segments)
        for segment, rules in segments.items():
            for rank, rule in enumerate(rules, 1):
                shared_with = [
                    other
                    for other in rule_keys
                    if other != segment and repr(rule[:2]) in rule_keys[other]
                ]
                expected.append(
                    (labeling, segment, rank, *rule, rank <= 5, shared_with)
                )
    assert_same_rows(
        review_mined_segments(spark, "unused", str(tmp_path), rules_dir), expected
    )

    def read_segment_export(name: str, *columns: str) -> list[tuple]:
        return [
            tuple(record[column] for column in columns)
            for record in read_export(tmp_path / f"segment_{name}.csv")
        ]

    counts = [
        (labeling, segment, str(len(rules)))
        for labeling, segments in rules_by_labeling.items()
        for segment, rules in segments.items()
    ]
    overlaps = [
        (labeling, *map(str, row))
        for labeling, segments in rules_by_labeling.items()
        for row in count_segment_overlaps(segments)
    ]
    assert_same_rows(
        read_segment_export("comparison", "labeling", "segment", "num_rules"), counts
    )
    assert_same_rows(
        read_segment_export(
            "overlap", "labeling", "segment_a", "segment_b", "shared_rules"
        ),
        overlaps,
    )
    top_rules = sorted((*row[:2], str(row[2])) for row in expected if row[-2])
    assert read_segment_export("top_rules", "labeling", "segment", "rank") == top_rules


@pytest.mark.parametrize("labeling", [None, "buyer_type"])
def test_external_rule_file_reviews_also_accept_mined_rules(spark, mined, labeling):
    rules_dir = mined[0]
    segments = mined[1][labeling or "cluster"]
    report_df = rule_review.segment_rule_report(spark, rules_dir, labeling).select(
        "segment", "num_rules"
    )
    assert_same_rows(
        report_df, [(segment, len(rules)) for segment, rules in segments.items()]
    )
    top_rules_df = rule_review.top_rules_per_segment(
        spark, rules_dir, 1, labeling
    ).select("segment", "lift")
    assert_same_rows(
        top_rules_df, [(segment, rules[0][-1]) for segment, rules in segments.items()]
    )
    assert_same_rows(
        rule_review.segment_rule_overlap(spark, rules_dir, labeling),
        count_segment_overlaps(segments),
    )


def test_review_raises_on_missing_rules_but_accepts_empty_rules(
    spark, empty_shop, tmp_path
):
    with pytest.raises(MissingInputError, match="no mined segment rules"):
        review_mined_segments(spark, empty_shop, rules_dir=str(tmp_path))
    assert review_mined_segments(spark, empty_shop, str(tmp_path)).isEmpty()
