"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    COLUMNS,
    EDGE_CASE_ROWS,
    with_clashing_columns,
    create_documents_df,
    replace_random_words,
    nulls_last,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm import near_dedup
from tillroll.llm.components import connected_components
from tillroll.llm.minhash import MinHash
from tillroll.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillroll.sources.scratch import create_local_dataframe


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: nulls_last(row[0]))
    shingle_sets, roots = [build_shingles(row[1], width) for row in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and roots[i] != roots[j]
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    ]


def build_near_threshold_rows() -> list[tuple]:
    """Build texts near the similarity threshold: variants of an omitted base text, a long edit chain, and a shared prefix."""
    rng = random.Random(11)
    base_text = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    shared_prefix = generate_text(rng, 60)
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(150)
    ] + chain
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(4, 40))}" for _ in range(150)
    ]
    texts += [generate_text(rng, 50) for _ in range(50)] + texts[::10]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("width, limit", [(2, 1000), (2, 12), (5, 25)])
def test_finds_duplicates_across_block_and_tile_boundaries(
    spark, spread_out, monkeypatch, width, limit
):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", limit)
    monkeypatch.setattr(near_dedup, "TILE_NODES", limit)
    actual_df = find_near_duplicates(
        create_documents_df(spark, build_near_threshold_rows()), MinHash(width)
    )
    assert_same_rows(
        actual_df, brute_force_near_duplicates(build_near_threshold_rows(), width)
    )


def test_similarity_threshold_is_exact(spark):
    def build_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 1))

    rows = enumerate(
        [
            build_text("a", 1000),
            build_text("A", 800),
            build_text("b", 1000),
            build_text("b", 799),
            "é",
            "É",
            "one",
            " ONE\n",
        ]
    )
    actual_df = find_near_duplicates(create_documents_df(spark, rows), MinHash(2))
    assert_same_rows(
        actual_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 5, 6, 6])
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_deduplicates_edge_cases_to_one_row_per_component(spark, rows):
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    expected = brute_force_near_duplicates(rows, 5)
    assert_same_rows(find_near_duplicates(documents_df), expected)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns and set(
        collect_rows(deduped_df.select(*COLUMNS))
    ) <= set(rows)
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_large_near_duplicate_cluster_is_resolved_without_tiles(spark, monkeypatch):
    tile_row_counts = []
    original_open_tiles = near_dedup._open_tiles

    def open_tiles_spy(*args):
        tiles_df = original_open_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_open_tiles", open_tiles_spy)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 100)
    rng = random.Random(12)
    base_text = generate_text(rng, 100)
    documents_df = create_documents_df(
        spark,
        [(doc_id, replace_random_words(rng, base_text, 2)) for doc_id in range(3000)],
    )
    assert collect_rows(
        find_near_duplicates(documents_df, MinHash(2)).groupBy("component_id").count()
    ) == [(0, 3000)]
    assert tile_row_counts == [0]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 30, 80])
def test_minhash_estimates_are_unbiased_with_theoretical_variance(bits, shared):
    minhash = MinHash(1, bits=bits)
    unique_per_side = (100 - shared) // 2
    word_ranges = (range(shared + unique_per_side), range(unique_per_side, 100))
    texts = [
        " ".join(f"{pair_id}/{word}" for word in word_range)
        for pair_id in range(300)
        for word_range in word_ranges
    ]
    signatures = minhash.signatures(
        minhash.minima(minhash.shingle_sets(pa.array(texts)))
    )
    estimates = np.diag(minhash.estimates(signatures[::2], signatures[1::2]))
    mismatch_prob = (1 - shared / 100) * (1 - 2**-bits)
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.015)
    assert estimates.std() == pytest.approx(
        (mismatch_prob * (1 - mismatch_prob) / 200) ** 0.5 / (1 - 2**-bits), rel=0.2
    )


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(13).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (400, 400),
        (chain[1], chain[0]),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert_same_rows(
        components_df,
        [
            *((node, 0) for node in range(1, 100)),
            *((node, 200) for node in range(201, 301)),
        ],
    )
