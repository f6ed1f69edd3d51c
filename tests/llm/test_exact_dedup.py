"""Tests that block-based exact deduplication groups texts if and only if they match after whitespace normalization."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    COLUMNS,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    create_documents_df,
    nulls_last,
)
from tests.support import assert_same_rows, max_partition_fraction, collect_rows
from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def expected_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: nulls_last(row[0])):
        doc_ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            i == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in doc_ids_by_text.items()
        for i, doc_id in enumerate(doc_ids)
    ]


def build_short_text_rows() -> list[tuple]:
    """Build rows for all strings up to length 5 over three characters, plus longer near-identical texts and duplicates."""
    texts = [
        "".join(chars) for length in range(6) for chars in product("aé ", repeat=length)
    ]
    texts += [
        "ab" * 20,
        "ab" * 21,
        *("ab" * i + "ba" + "ab" * (19 - i) for i in range(20)),
    ]
    return list(enumerate([*texts, *random.Random(10).choices(texts, k=300)]))


@pytest.mark.parametrize("block_bytes, sample_share", [(1, 0.0), (3, 0.5)])
def test_groups_match_reference_with_small_blocks_and_many_levels(
    spark, spread_out, monkeypatch, block_bytes, sample_share
):
    monkeypatch.setattr(exact_dedup, "SAMPLE_SHARE", sample_share)
    actual_df = find_exact_duplicates(
        create_documents_df(spark, build_short_text_rows()), block_bytes
    )
    assert_same_rows(actual_df, expected_exact_duplicates(build_short_text_rows()))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "hash", lambda *columns: F.lit(-7))
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, build_short_text_rows()), 8),
        expected_exact_duplicates(build_short_text_rows()),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_deduplicates_edge_cases_to_one_row_per_text(spark, rows):
    documents_df = with_clashing_columns(create_documents_df(spark, rows), "sha256")
    expected = expected_exact_duplicates(rows)
    assert_same_rows(find_exact_duplicates(documents_df, 2**16), expected)
    deduped_df = drop_exact_duplicates(documents_df, 2**16)
    deduped_rows = collect_rows(deduped_df.select(*COLUMNS))
    assert deduped_df.columns == documents_df.columns and set(deduped_rows) <= set(rows)
    assert_same_rows(
        expected_exact_duplicates(deduped_rows),
        [(*row[:2], 1, *row[3:]) for row in expected if row[3]],
    )


def test_heavily_duplicated_text_does_not_skew_sort(spark, spread_out, monkeypatch):
    partition_fractions = []
    original_pair_up = exact_dedup._pair_up

    def pair_up_spy(blocks_df):
        partition_fractions.append(
            max_partition_fraction(blocks_df.filter(F.col("name") != 0))
        )
        return original_pair_up(blocks_df)

    monkeypatch.setattr(exact_dedup, "_pair_up", pair_up_spy)
    documents_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'spam', string(id)) AS text"
    )
    assert (
        find_exact_duplicates(documents_df)
        .filter("group_size = 10000 AND keep_id = 0")
        .count()
        == 10_000
    )
    assert max(partition_fractions) < 1 / 5
