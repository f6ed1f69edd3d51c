"""Tests for tokenization and token file round trips."""

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_clashing_columns,
    create_documents_df,
    nulls_last,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm import tokenizing
from tillroll.llm.token_files import (
    TOKENS_PER_BATCH,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tillroll.llm.tokenizing import END_ID, Encoder


@pytest.mark.parametrize(
    "file, cached",
    [("word_bpe_49k", 10**6), ("word_bpe_49k", 0), ("byte_bpe_50k", 10**6)],
)
def test_encoder_matches_reference_tokenizer_on_full_texts(
    spark, monkeypatch, file, cached
):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", cached)
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{file}.json")
    rng = random.Random(cached)
    fragments = [*"ab ÉΣİ9.'\n\t\x0b\x1c\x85  ́​🌶", "  ", "'s", "'ll", "<|endoftext|>"]
    encoder = Encoder.load(spark, path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            [*encoding.ids, END_ID]
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_encodes_words_containing_the_separator(encoder, ids_of):
    texts = [
        "tea \x01 milk\x01 \x01\x01 \x01oat",
        " ".join(f"word{i}" for i in range(1000)),
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize(
    "rows, length",
    [(EDGE_CASE_ROWS, 64), (EDGE_CASE_ROWS[:5], 1), ([(1, None)], 8), ([], 8)],
)
def test_round_trip_preserves_documents_in_id_order(
    spark, spread_out, encoder, ids_of, tmp_path, rows, length
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_clashing_columns(create_documents_df(spark, rows), "text_hash"),
        output_dir,
        encoder,
        length,
    )
    actual = sorted(
        collect_rows(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in rows), key=nulls_last
    )
    assert [row[1] for row in actual] == list(
        accumulate((row[2] for row in actual), initial=0)
    )[:-1]
    decoded = [
        (doc_id, count, np.frombuffer(ids, "<u4").tolist())
        for doc_id, _, count, ids in actual
    ]
    assert_same_rows(
        decoded, [(row[0], len(ids_of(row[1])), ids_of(row[1])) for row in rows]
    )


def test_duplicate_rows_are_distributed_across_write_tasks(
    spark, spread_out, encoder, ids_of, tmp_path
):
    documents_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same old row' AS text"
    )
    token_counts = [
        file.tokens
        for file in write_token_files(documents_df, str(tmp_path), encoder).collect()
    ]
    assert sum(token_counts) == 4000 * len(ids_of("the same old row"))
    assert max(token_counts) <= sum(token_counts) / 4


def test_sequences_support_zero_copy_random_access(spark, encoder, ids_of, tmp_path):
    repeats = TOKENS_PER_BATCH // 3 + 100
    token_stream = [*ids_of("one two three")[:-1] * repeats, END_ID]
    documents_df = create_documents_df(spark, [(1, "one two three " * repeats)])
    (entry,) = write_token_files(documents_df, str(tmp_path), encoder, 1000).collect()
    file = TokenFile((tmp_path / entry.file_name).as_uri())
    assert (len(file), entry.sequences, entry.tokens) == (
        len(token_stream) // 1000 + 1,
        len(file),
        len(token_stream),
    )

    allocated_before = pa.total_allocated_bytes()
    sequences = {index: file[index] for index in (len(file) - 1, 0, 517, len(file) - 2)}
    assert pa.total_allocated_bytes() <= allocated_before
    for index, (ids, mask) in sequences.items():
        expected = token_stream[index * 1000 : (index + 1) * 1000]
        assert (
            len(ids) == 1000
            and not ids.flags.owndata
            and ids[mask.to_pylist()].tolist() == expected
        )
    with pytest.raises(IndexError):
        file[len(file)]
    assert (
        np.frombuffer(
            read_token_files(spark, str(tmp_path)).first().ids, "<u4"
        ).tolist()
        == token_stream
    )


def test_token_ids_over_16_bits_use_a_wider_dtype(spark, ids_of, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, "tea")]),
        str(tmp_path),
        Encoder.load(spark, end_id=70_000),
    )
    actual = read_token_files(spark, str(tmp_path)).first().ids
    assert np.frombuffer(actual, "<u4").tolist() == [*ids_of("tea")[:-1], 70_000]
