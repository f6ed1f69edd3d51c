"""Integration tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    COLUMNS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    with_clashing_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.sources.scratch import stage


def collect_stage_results(spark, documents_df) -> list[list[tuple]]:
    """Return the output rows of each stage before packing, followed by (doc_id, token IDs) for each packed document."""
    results, input_dtypes = [], documents_df.dtypes
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        documents_df = stage(stage_fn(spark, documents_df, ""))
        assert documents_df.dtypes == input_dtypes
        results.append(collect_rows(documents_df.select(*COLUMNS)))
    packed_by_rank = {}
    for chunk in sorted(
        corpus_pipeline.STAGES[-1][1](spark, documents_df, "").collect(),
        key=lambda chunk: chunk.start,
    ):
        packed_by_rank.setdefault(chunk.doc_rank, (chunk.doc_id, []))[1].extend(
            np.frombuffer(chunk.ids, "<u2").tolist()
        )
    return [*results, list(packed_by_rank.values())]


def test_drops_bad_rows_at_expected_stage_and_keeps_clean_documents(spark, ids_of):
    rng = random.Random(16)
    clean_rows = [
        (n, generate_text(rng, 200, lang), lang, "abc"[n // 30], 0)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    near_duplicates = [
        (200 + row[0], replace_random_words(rng, row[1], 2), *row[2:])
        for row in clean_rows[:10]
    ]
    exact_duplicates = [
        (300 + row[0], row[1].replace(" ", "\n", 5), *row[2:])
        for row in clean_rows[5:15]
    ]
    invalid_rows = [
        (400, "1 2 3 $$$", "ka", "a", 0),
        (401, None, "ka", "a", 0),
        (402, "完全に別の文字", None, "a", 0),
    ]
    language_filtered, exact_deduped, near_deduped, mixed, packed = (
        collect_stage_results(
            spark,
            create_documents_df(
                spark, clean_rows + near_duplicates + exact_duplicates + invalid_rows
            ),
        )
    )

    assert_same_rows(language_filtered, clean_rows + near_duplicates + exact_duplicates)
    assert_same_rows(exact_deduped, clean_rows + near_duplicates)
    assert_same_rows(near_deduped, clean_rows)
    assert (
        Counter(row[3] for row in mixed) == {"a": 60, "b": 25, "c": 50}
        and max(Counter(mixed).values()) == 2
    )
    assert_same_rows(packed, [(row[0], ids_of(row[1])) for row in mixed])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_are_either_unchanged_or_dropped(spark, ids_of, rows):
    *stage_outputs, packed = collect_stage_results(
        spark,
        with_clashing_columns(
            create_documents_df(spark, rows), "size", "score", "lang_pred"
        ),
    )
    for input_rows, output_rows in zip([rows, *stage_outputs], stage_outputs):
        assert set(output_rows) <= set(input_rows) and bool(output_rows) == bool(rows)
    assert len({tuple(split_words(row[1])) for row in stage_outputs[2]}) == len(
        stage_outputs[2]
    )
    assert_same_rows(packed, [(row[0], ids_of(row[1])) for row in stage_outputs[-1]])


def test_end_to_end_run_fills_all_but_last_sequence(spark, small_shop):
    sequence_lengths = sorted(
        collect_rows(
            corpus_pipeline.run(spark, small_shop).groupBy("sequence_id").sum("length")
        )
    )
    assert len(sequence_lengths) > 10 and sequence_lengths[:-1] == [
        (sequence_id, 4096) for sequence_id in range(len(sequence_lengths) - 1)
    ]
