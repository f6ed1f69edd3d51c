"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte context tree, evaluated using prediction by partial matching (PPM; Cleary and Witten, 1984)
with Moffat's escape method C and full exclusion. The model is static, so the cost of a byte depends only on the few
preceding bytes, and a task computes it once per distinct n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    find_sorted,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
    prepare_workers,
    run_starts,
)
from tillroll.llm.corpus import text_or_empty
from tillroll.operators.ranking import with_rank_per_group
from tillroll.sources.scratch import stage, temporary_stages

UNDETERMINED_LANGUAGE = "und"
# This byte never occurs in UTF-8. It pads the context at the start of a text and separates the texts in a batch.
_PAD_BYTE = 0xFF
_MAX_ORDER = 6


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. An n-gram is a context plus the next byte, packed as a big-endian integer."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    # Total count of each context's successor symbols in the next shorter context, where an escape excludes them.
    shorter_totals: np.ndarray


class ContextTree:
    """Byte statistics for one language, covering all context lengths up to ``order``."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            totals = np.bincount(inverse, counts)
            parent_counts = np.zeros(len(suffixes))
            if length:
                parent = self._levels[-1]
                parent_counts = parent.gram_counts[
                    np.searchsorted(parent.grams, _last_bytes(suffixes, length))
                ]
            starts = run_starts(suffixes >> 8)
            sums = (
                np.add.reduceat(values, starts)
                for values in (totals, np.ones(len(suffixes)), parent_counts)
            )
            self._levels.append(
                _ContextLevel(suffixes, totals, suffixes[starts] >> 8, *sums)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each n-gram's last byte, including escapes from longer contexts."""
        bits, num_excluded, excluded_total = np.zeros((3, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(is_pending)
            has_context, context_idx = find_sorted(
                level.contexts, _last_bytes(ngrams[rows] >> 8, length)
            )
            rows = rows[has_context]
            escape_counts = level.followers[context_idx] - num_excluded[rows]
            total = level.totals[context_idx] - excluded_total[rows] + escape_counts
            has_ngram, ngram_idx = find_sorted(
                level.grams, _last_bytes(ngrams[rows], length + 1)
            )
            symbol_counts = escape_counts.copy()
            symbol_counts[has_ngram] = level.gram_counts[ngram_idx]
            # Escaping costs zero bits if all of the context's symbols are already excluded.
            bits[rows] += np.log2(np.maximum(total, 1) / np.maximum(symbol_counts, 1))
            num_excluded[rows], excluded_total[rows] = (
                level.followers[context_idx],
                level.shorter_totals[context_idx],
            )
            is_pending[rows[has_ngram]] = False
        bits[is_pending] += np.log2(256 - num_excluded[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, ordered by label."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        ngrams, starts = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        non_pad_idx = np.flatnonzero(_last_bytes(distinct, 1) != _PAD_BYTE)
        non_pad_idx = non_pad_idx[np.argsort(distinct[non_pad_idx])]
        costs = np.zeros(len(distinct))
        lengths = np.empty((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            costs[non_pad_idx] = tree.code_lengths(distinct[non_pad_idx])
            lengths[:, column] = np.add.reduceat(costs.take(codes), starts)
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its posterior under a uniform prior, and its bits per byte."""
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        labels, (scores, bits_per_byte) = np.full(
            len(texts), UNDETERMINED_LANGUAGE, object
        ), np.zeros((2, len(texts)))
        if is_scorable.any():
            texts = texts.filter(is_scorable)
            lengths = self.code_lengths(texts)
            min_lengths = lengths.min(axis=1)
            labels[is_scorable] = np.array(list(self.trees), object)[
                lengths.argmin(axis=1)
            ]
            scores[is_scorable] = 1 / np.exp2(min_lengths[:, None] - lengths).sum(
                axis=1
            )
            bits_per_byte[is_scorable] = (
                min_lengths / pc.binary_length(texts).to_numpy()
            )
        fields = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def train_language_model(
    labelled: DataFrame,
    order: int = 3,
    max_grams: int = 100_000,
    max_languages: int = 100,
) -> LanguageModel:
    """Train a model by counting the byte n-grams in ``text`` per ``lang``, without sampling or truncation.

    To bound its size, the model keeps the ``max_languages`` labels with the most text and the ``max_grams`` most
    frequent n-grams of each. Rows with a null label or no text are ignored, and duplicate rows are counted each time.
    Without any training data, the model has no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    partial_counts = map_batches(
        texts, _count_ngrams, "lang string, gram bigint, count bigint", order=order
    )
    with temporary_stages(labelled.sparkSession):
        counts = stage(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        sizes = counts.groupBy("lang").agg(F.sum("count").alias("size"))
        top_languages = sizes.orderBy(F.desc("size"), "lang").limit(max_languages)
        filtered_counts = counts.join(F.broadcast(top_languages), "lang", "left_semi")
        ranked = with_rank_per_group(
            filtered_counts, "rank", ["lang"], [F.desc("count"), "gram"]
        )
        top_ngrams = ranked.filter(F.col("rank") <= max_grams).drop("rank").toArrow()
    trees = {}
    for language in sorted(top_ngrams["lang"].unique().to_pylist()):
        language_ngrams = top_ngrams.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_ngrams["gram"].to_numpy(),
            language_ngrams["count"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and the text's ``bits_per_byte`` in that language.

    Predictions depend only on the full text, so duplicate rows get the same result. Null texts and texts without
    letters get ``und``, score 0 and null ``bits_per_byte``, as do all texts if the model has no languages. Ties go to
    the first label. Existing columns are preserved unless replaced by a new one. Empty input gives empty output.
    """
    prediction = _predict_language(documents, model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in one of the model's languages, with all columns unchanged.

    A text is rejected if it is null or has no letters, if no language reaches ``min_score``, or if none encodes it
    within ``max_bits_per_byte`` (8 means no compression). If the model has no languages, both thresholds are skipped
    and only texts without letters are rejected.
    """
    if not model.trees:
        return documents.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(documents, model)
    return documents.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast_model.value.predict(chunk["text"]) for chunk in chunks]
        )

    return predict(text_or_empty())


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], language))]):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(chunk["text"], order)[0]
                ).flatten()
                result = pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
                yield result.filter(_last_bytes(ngrams.to_numpy(), 1) != _PAD_BYTE)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams of ``order + 1`` bytes and each text's start offset. Every text is followed by padding."""
    padding = bytes([_PAD_BYTE]) * 7
    joined = padding.join([b"", *texts.cast(pa.binary()).to_pylist(), b""])
    windows = np.ndarray(len(joined) - len(padding), ">i8", joined, strides=1)
    return (
        _last_bytes(windows, order + 1),
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + len(padding))[:-1],
    )


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)
