"""Pruned search over a sharded index matches brute-force BM25 scoring."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    create_documents_df,
    nulls_last,
    read_document_rows,
)
from tests.support import collect_rows
from tillroll.llm import search
from tillroll.llm.search import SearchIndex
from tillroll.llm.wand import Shard, ShardSearcher, TermCounts
from tillroll.sources.scratch import create_local_dataframe


def brute_force_search(
    rows: list[tuple], queries: list[tuple], k: int, k1: float = 1.2, b: float = 0.75
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(
                r"[a-z0-9\x80-\U0010ffff]+",
                "".join(char.lower()[0] for char in text or ""),
            )
        )

    term_freqs = [count_terms(row[1]) for row in rows]
    hits = []
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_length = sum(tf.total() for tf in term_freqs) / max(len(rows), 1)
    idf = {
        term: math.log(1 + (len(rows) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    norms = [k1 * (1 - b + b * tf.total() / (avg_length or 1)) for tf in term_freqs]
    for query_id, text in queries:
        query_terms = count_terms(text).keys()
        scored = [
            (
                row[0],
                math.fsum(
                    idf[term] * tf[term] * (k1 + 1) / (tf[term] + norm)
                    for term in matched_terms
                ),
            )
            for row, tf, norm in zip(rows, term_freqs, norms)
            if (matched_terms := query_terms & tf.keys())
        ]
        scored.sort(key=lambda hit: (-hit[1], nulls_last(hit[0])))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return hits


def assert_same_hits(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(hits, key=lambda hit: list(map(nulls_last, hit)))
        for hits in (actual, expected)
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-5
    )


def create_queries_df(spark, queries: list[tuple]):
    return with_clashing_columns(
        create_local_dataframe(spark, queries, "query_id bigint, text string")
    )


@pytest.mark.parametrize(
    "partitions, postings, settings",
    [(1, 10**6, (100, 2.0, 0.3)), (40, 1, (3, 1.2, 0.75))],
)
def test_ties_and_edge_cases_match_brute_force_across_shards_and_waves(
    spark, monkeypatch, partitions, postings, settings
):
    monkeypatch.setattr(search, "WAVE_GROWTH", 2)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "Tea, milk & TEA!") for doc_id in range(100, 160)),
    ]
    queries = [row[:2] for row in EDGE_CASE_ROWS[55:]] + [
        (1, "tea"),
        (2, "unheard"),
        (None, "milk kaki"),
    ]
    index = SearchIndex.build(
        with_clashing_columns(create_documents_df(spark, rows, partitions)),
        shard_postings=postings,
    )
    hits_df = index.search(create_queries_df(spark, queries), *settings)
    assert_same_hits(
        collect_rows(hits_df), brute_force_search(rows, queries, *settings)
    )


def test_multi_pass_search_matches_brute_force(spark, monkeypatch):
    rows, pass_sizes = EDGE_CASE_ROWS[:60], []
    queries = [row[:2] for row in rows[:30]]

    def best_hits_spy(
        index, queries_df, *args, best_hits=SearchIndex._best_hits, **kwargs
    ):
        pass_sizes.append(queries_df.count())
        return best_hits(index, queries_df, *args, **kwargs)

    monkeypatch.setattr(SearchIndex, "_best_hits", best_hits_spy)
    hits_df = SearchIndex.build(create_documents_df(spark, rows)).search(
        create_queries_df(spark, queries).repartition(3), pass_bytes=1
    )
    assert_same_hits(collect_rows(hits_df), brute_force_search(rows, queries, 10))
    assert len(pass_sizes) == 3 and sum(pass_sizes) == len(queries)


def test_shards_from_one_task_use_separate_row_groups(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 300})
    rows = [
        (doc_id, " ".join(f"w{doc_id * 40 + i}" for i in range(50)))
        for doc_id in range(1200)
    ]
    rows[700] = 700, "w7 " * 70_000
    index = SearchIndex.build(
        create_documents_df(spark, rows, 1),
        str(tmp_path / "index"),
        shard_postings=15_000,
    )
    (metadata,) = map(pq.read_metadata, (tmp_path / "index").glob("*.parquet"))
    assert metadata.num_row_groups == metadata.num_rows == 4
    queries = [(1, "w7 w47000"), (2, rows[290][1])]
    assert_same_hits(
        collect_rows(index.search(create_queries_df(spark, queries), k1=2)),
        brute_force_search(rows, queries, 10, 2),
    )


def test_search_rejects_zero_k(spark):
    with pytest.raises(ValueError, match="at least one hit"):
        SearchIndex.build(create_documents_df(spark, [(1, "tea")])).search(
            create_queries_df(spark, [(1, "tea")]), k=0
        )


def test_saved_index_can_be_reopened(spark, tmp_path):
    SearchIndex.build(
        create_documents_df(spark, [(1, "green tea"), (2, "milk")]),
        str(tmp_path / "index"),
    )
    hits_df = SearchIndex.open(spark, str(tmp_path / "index")).search(
        create_queries_df(spark, [(7, "tea")])
    )
    assert_same_hits(
        collect_rows(hits_df), [(7, 1, 1, math.log(2) * 2.2 / (1 + 1.2 * 1.25))]
    )


@pytest.mark.parametrize(
    "rows, queries",
    [([], [(1, "tea")]), ([(1, None)], [(1, "tea")]), ([(1, "tea")], [])],
)
def test_empty_corpus_or_query_set_returns_no_hits(spark, rows, queries):
    assert (
        SearchIndex.build(create_documents_df(spark, rows))
        .search(create_queries_df(spark, queries))
        .isEmpty()
    )


def test_pruning_skips_full_scoring_for_most_documents(medium_shop):
    texts = pa.array([row[1] for row in read_document_rows(medium_shop)])
    shard = Shard.invert([TermCounts.of(texts)])
    idf = np.log1p((len(texts) - shard.list_lengths + 0.5) / (shard.list_lengths + 0.5))
    searcher = ShardSearcher(
        shard, idf, shard.lengths.mean(), 1.2, 0.75, np.arange(len(texts))
    )
    queries = pa.array([TermCounts.of(texts[i : i + 1]).terms for i in range(50)])
    assert sum(len(hits) for hits, _ in searcher.search(queries, 5, [1] * 50)) == 250
    assert searcher.scored < 0.2 * 50 * len(texts)
