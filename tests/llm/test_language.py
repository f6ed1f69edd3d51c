"""Tests for prediction by partial matching (PPM) code lengths and the language identification based on them."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    with_clashing_columns,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents_df(spark, EDGE_CASE_ROWS[:60]))


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_context_byte_pairs(text: str):
        padded = b"\xff" * order + text.encode()
        return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, byte in (
        pair for example in training_texts for pair in iter_context_byte_pairs(example)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    for context, byte in iter_context_byte_pairs(text):
        excluded = set()
        for start in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in counts_by_context[context[start:]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_bytewise_reference(spark, order):
    rows, rng = EDGE_CASE_ROWS[:12], random.Random(8)
    model = train_language_model(create_documents_df(spark, rows), order)
    texts = [
        "",
        "k",
        "🌶 unseen\x00",
        rows[0][1],
        *(generate_text(rng, 15, lang) for lang in SYLLABLES),
    ]
    training_sets = [
        [row[1] for row in rows if row[2] == lang] for lang in sorted(SYLLABLES)
    ]
    expected = [
        [reference_code_length(examples, text, order) for examples in training_sets]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"kak", b"?ki", b"???", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "big") for byte in range(256)]
    )
    assert np.exp2(-model.trees["ka"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_size_limited_model_keeps_and_predicts_largest_languages(spark):
    rng = random.Random(9)
    rows = [
        (0, generate_text(rng, num_words, lang), lang)
        for lang, num_words in (("ka", 900), ("ül", 900), ("zh", 5))
    ]
    model = train_language_model(
        create_documents_df(spark, rows), max_grams=50, max_languages=2
    )
    predictions = model.predict(
        pa.array([generate_text(rng, 30, lang) for lang in model.trees])
    )
    assert (
        predictions.field("lang_pred").to_pylist() == list(model.trees) == ["ka", "ül"]
    )


def test_edge_case_rows_get_valid_predictions(spark):
    documents_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "score"
    )
    predictions_df = identify_languages(
        documents_df, train_language_model(documents_df)
    )
    assert predictions_df.columns == [
        *documents_df.columns,
        "lang_pred",
        "bits_per_byte",
    ] and predictions_df.count() == len(EDGE_CASE_ROWS)
    for doc_id, text, lang, lang_pred, score in collect_rows(
        predictions_df.select("doc_id", "text", "lang", "lang_pred", "score")
    ):
        if not any(map(str.isalpha, text or "")):
            assert (lang_pred, score) == ("und", 0)
        else:
            assert 1 / 3 <= score <= 1 and lang_pred in (
                [lang] if lang and doc_id in range(70) else SYLLABLES
            )


def test_filter_drops_texts_with_no_known_language(spark, model):
    rejected_rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34"),
        (4, "完全に別の文字で書かれた文章"),
    ]
    assert_same_rows(
        filter_by_language(
            create_documents_df(spark, [*EDGE_CASE_ROWS[:62], *rejected_rows]), model
        ),
        EDGE_CASE_ROWS[:62],
    )


def test_code_length_ties_resolve_to_first_sorted_label(spark):
    model = train_language_model(
        create_documents_df(spark, [(1, "tea", "b"), (2, "tea", "a")])
    )
    prediction = model.predict(pa.array(["tea"]))[0].as_py()
    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)


@pytest.mark.parametrize("rows", [[], [(1, "tea"), (2, "42"), (3, None, "ka")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    documents_df = create_documents_df(spark, rows)
    model = train_language_model(documents_df)
    assert collect_rows(
        identify_languages(documents_df, model).select("lang_pred")
    ) == [("und",)] * len(rows)
    assert (
        collect_rows(filter_by_language(documents_df, model).select("doc_id", "text"))
        == rows[:1]
    )
