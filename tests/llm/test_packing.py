"""Tests that sequence packing preserves all tokens, leaves no gaps and places similar documents together."""

import random
import zlib
from collections import defaultdict
from itertools import groupby, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    with_clashing_columns,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, max_partition_fraction, collect_rows
from tillroll.llm.packing import hilbert_keys, pack_documents


@pytest.mark.parametrize("dimensions, bits", [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "rows, length", [(EDGE_CASE_ROWS, 256), ([(1, None), (2, "tea")], 1), ([], 8)]
)
def test_chunks_fill_sequences_and_reconstruct_documents(
    spark, encoder, ids_of, rows, length
):
    chunks = pack_documents(
        with_clashing_columns(create_documents_df(spark, rows)), encoder, length
    ).collect()
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
    tokens_by_doc = defaultdict(list)
    global_offset = 0
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_rank, chunk.doc_id, chunk.doc_tokens]
        assert (chunk.sequence_id, chunk.offset) == divmod(
            global_offset, length
        ) and 0 < chunk.length <= length - chunk.offset
        assert chunk.start == len(token_ids)
        token_ids += np.frombuffer(chunk.ids, encoder.id_type).tolist()
        global_offset += chunk.length
    assert [chunk.curve_key for chunk in chunks] == sorted(
        chunk.curve_key for chunk in chunks
    )
    assert [rank for rank, *_ in tokens_by_doc] == list(range(len(rows)))
    expected = [(row[0], len(ids_of(row[1])), ids_of(row[1])) for row in rows]
    assert_same_rows([(*key[1:], ids) for key, ids in tokens_by_doc.items()], expected)


def test_similar_documents_are_adjacent_regardless_of_input_partitioning(
    spark, encoder
):
    rng = random.Random(14)
    languages = list(SYLLABLES) * 100
    rows = [
        (doc_id, generate_text(rng, 300, lang)) for doc_id, lang in enumerate(languages)
    ]
    doc_ranks = collect_rows(
        pack_documents(create_documents_df(spark, rows), encoder)
        .select("doc_rank", "doc_id")
        .distinct()
    )
    assert len(list(groupby(languages[doc_id] for _, doc_id in sorted(doc_ranks)))) < 30
    repacked_df = pack_documents(create_documents_df(spark, rows[::-1], 7), encoder)
    assert_same_rows(repacked_df.select("doc_rank", "doc_id").distinct(), doc_ranks)


def test_duplicate_rows_are_packed_without_partition_skew(spark, encoder, ids_of):
    text = "the same old row, again and again"
    num_copies = 2000
    packed_df = pack_documents(
        create_documents_df(spark, [(7, text)] * num_copies), encoder, 64
    )
    global_offset = 0
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert (sequence_id, offset) == divmod(global_offset, 64)
        global_offset += length
    assert global_offset == num_copies * len(ids_of(text))
    assert max_partition_fraction(packed_df) < 1 / 5
