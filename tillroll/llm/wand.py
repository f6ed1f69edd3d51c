"""Inverted index shards and exact top-k BM25 search using block-max WAND (Ding and Suel, 2011).

A document becomes a *pivot* and is fully scored only if the sum of its block maxima across the query's posting lists
reaches the current k-th best score. Instead of advancing cursors one posting at a time, this check is vectorized over
all documents in the shard, and pivots are scored in batches as the threshold rises. Block size varies by posting list
(Mallia et al., 2017): long lists use one block per few documents, while short lists use one per posting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import EncodedWords, lengths_to_offsets, run_starts

# Scores are fixed-point multiples of this unit, so sums are exact and independent of sharding and summation order.
SCORE_UNIT = 2.0**-24
BLOCK_DOCUMENTS = 4
# A posting list is considered long if it contains at least this fraction of the shard's documents.
LONG_LIST_SHARE = 1 / 12
# Initial scoring batch size. Pivots with the highest upper bounds are scored first.
FIRST_BATCH = 64

Hits = tuple[np.ndarray, np.ndarray]

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def split_terms(texts: pa.Array) -> EncodedWords:
    """Lowercase each text and split it into terms on ASCII punctuation, control characters and whitespace."""
    lowered = pc.utf8_lower(texts)
    validity, offsets, characters = lowered.buffers()
    normalized = pa.py_buffer(characters.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return EncodedWords.split(
        pa.Array.from_buffers(
            lowered.type, len(lowered), [validity, offsets, normalized]
        )
    )


@dataclass(frozen=True)
class TermCounts:
    """Distinct terms (as 64-bit hashes) and term frequencies per document, flattened in document order."""

    lengths: np.ndarray
    distinct: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Compute term frequencies for each text."""
        words = split_terms(texts)
        lengths = np.diff(words.offsets)
        occurrences = np.sort(
            np.repeat(np.arange(len(texts)) << 32, lengths) | words.codes
        )
        starts = run_starts(occurrences)
        entries = occurrences[starts]
        frequencies = np.diff(starts, append=len(occurrences)).astype(np.int32)
        distinct = np.bincount(entries >> 32, minlength=len(texts))
        return cls(
            lengths,
            distinct,
            words.vocabulary_hashes().view(np.int64)[entries & 0xFFFFFFFF],
            frequencies,
        )


@dataclass(frozen=True)
class Shard:
    """An inverted index shard with zero-based document ids. Terms and posting lists are sorted."""

    lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def invert(cls, batches: Sequence[TermCounts]) -> Shard:
        """Build an inverted index from batches of per-document term counts."""
        counts = TermCounts(
            *map(np.concatenate, zip(*(vars(batch).values() for batch in batches)))
        )
        order = np.argsort(counts.terms, kind="stable")
        terms = counts.terms[order]
        starts = run_starts(terms)
        doc_ids = np.repeat(
            np.arange(len(counts.lengths), dtype=np.int32), counts.distinct
        )[order]
        list_lengths = np.diff(starts, append=len(terms)).astype(np.int32)
        return cls(
            counts.lengths,
            terms[starts],
            list_lengths,
            doc_ids,
            counts.frequencies[order],
        )


class ShardSearcher:
    """Searches a shard using per-posting BM25 scores precomputed from corpus-wide statistics.

    ``idf`` has one value per shard term, with 0 for terms that appear in no query. ``tie_order`` breaks ties between
    documents with equal scores.
    """

    def __init__(
        self,
        shard: Shard,
        idf: np.ndarray,
        mean_length: float,
        k1: float,
        b: float,
        tie_order: np.ndarray,
    ):
        is_queried = idf > 0
        queried_mask = np.repeat(is_queried, shard.list_lengths)
        sizes = shard.list_lengths[is_queried]
        doc_ids = shard.documents[queried_mask]
        frequencies = shard.frequencies[queried_mask]
        norms = k1 * (1 - b + b * shard.lengths / mean_length)
        impacts = frequencies * (k1 + 1.0)
        impacts /= norms[doc_ids] + frequencies
        impacts *= np.repeat(idf[is_queried] / SCORE_UNIT, sizes)
        impacts = np.ceil(impacts, out=impacts).astype(np.int64)
        self._terms = pa.array(shard.terms[is_queried])
        self._tie_order = tie_order
        self.scored = 0
        num_blocks = -(-len(shard.lengths) // BLOCK_DOCUMENTS)
        self._size = num_blocks * BLOCK_DOCUMENTS

        is_long = sizes >= LONG_LIST_SHARE * self._size
        long_mask = np.repeat(is_long, sizes)
        num_long = is_long.sum()
        self._long_number = np.where(is_long, np.cumsum(is_long) - 1, -1)
        # Store long lists in a dense matrix indexed by document, so seeking to a pivot is a single lookup.
        self._long_impacts = np.zeros(
            (self._size, num_long), np.min_scalar_type(impacts.max(initial=0))
        )
        self._long_impacts[
            doc_ids[long_mask], np.repeat(np.arange(num_long), sizes[is_long])
        ] = impacts[long_mask]
        # Quantize the block maxima, rounding up, so each block's sum fits in a narrow integer type.
        maxima = (
            self._long_impacts.reshape(num_blocks, BLOCK_DOCUMENTS, num_long)
            .max(axis=1)
            .astype(np.int64)
        )
        self._step = maxima.sum(axis=1).max() // 2**15 + 1
        quantized = -(-maxima // self._step)
        self._block_maxima = np.ascontiguousarray(
            quantized.T, np.min_scalar_type(quantized.sum(axis=1).max())
        )
        # Store short lists as byte strings, the fastest representation for concatenating hundreds at a time.
        self._document_bits = self._size.bit_length()
        postings = impacts[~long_mask] << self._document_bits | doc_ids[~long_mask]
        self._short_lists = _split_at_offsets(
            postings.tobytes(),
            lengths_to_offsets(np.where(is_long, 0, sizes)) * postings.itemsize,
        )

    def search(
        self, queries: pa.ListArray, k: int, thresholds: Iterable[int]
    ) -> Iterator[Hits]:
        """Return the top ``k`` documents that meet each query's threshold, with their scores.

        Each query is a list of distinct terms.
        """
        list_ids = pc.index_in(queries.flatten(), self._terms).fill_null(-1).to_numpy()
        long_ids = np.append(self._long_number, -1)[list_ids]
        offsets = lengths_to_offsets(queries.value_lengths().to_numpy())

        def split_by_query(
            positions: np.ndarray, values: Sequence
        ) -> Iterator[Sequence]:
            return (
                values[start:end]
                for start, end in pairwise(np.searchsorted(positions, offsets).tolist())
            )

        short_pos = np.flatnonzero((list_ids >= 0) & (long_ids < 0))
        long_pos = np.flatnonzero(long_ids >= 0)
        short_lists = split_by_query(short_pos, list_ids[short_pos])
        return map(
            partial(self._top_k, k),
            short_lists,
            split_by_query(long_pos, long_ids[long_pos]),
            thresholds,
        )

    def _top_k(
        self, k: int, short_ids: np.ndarray, long_ids: np.ndarray, threshold: int
    ) -> Hits:
        postings = np.frombuffer(
            bytearray().join(self._short_lists[short_ids].tolist()), np.int64
        )
        scores = np.zeros(self._size, np.int64)
        doc_ids = postings & (1 << self._document_bits) - 1
        np.add.at(
            scores, doc_ids, np.right_shift(postings, self._document_bits, out=postings)
        )
        long_bounds = (
            np.add.reduce(
                self._block_maxima.take(long_ids, axis=0),
                dtype=self._block_maxima.dtype,
            )
            * self._step
        )
        bounds = long_bounds.repeat(BLOCK_DOCUMENTS)
        bounds += scores

        (pivots,) = (bounds >= threshold).nonzero()
        top_docs = pivots[:0]
        batch_size = max(FIRST_BATCH, k)
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[bounds[pivots].argpartition(-batch_size)]
            pivots, batch = pivots[:-batch_size], pivots[-batch_size:]
            scores[batch] += (
                self._long_impacts.take(batch, axis=0)
                .take(long_ids, axis=1)
                .sum(axis=1, dtype=np.int64)
            )
            self.scored += len(batch)
            top_docs = np.concatenate([top_docs, batch[scores[batch] >= threshold]])
            if len(top_docs) >= k:
                top_docs = top_docs[
                    np.lexsort((self._tie_order[top_docs], -scores[top_docs]))[:k]
                ]
                threshold = scores[top_docs[-1]]
                pivots = pivots[bounds[pivots] >= threshold]
            batch_size *= 4
        return top_docs, scores[top_docs]


def _split_at_offsets(content: bytes, offsets: np.ndarray) -> np.ndarray:
    return np.fromiter(
        (content[start:end] for start, end in pairwise(offsets.tolist())),
        object,
        len(offsets) - 1,
    )
