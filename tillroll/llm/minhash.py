"""Compute shingle sets and b-bit MinHash sketches (Li and König, 2010) for batches of texts."""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.functions.draws import SEED
from tillroll.functions.exact import as_fraction
from tillroll.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    run_starts,
    splitmix64_mix,
)

# False negative rate of the similarity estimate alone, for a pair exactly at the threshold.
ESTIMATE_MISS_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketch operations for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. A sketch has ``bands * rows`` MinHash values and keeps ``bits`` bits of each. With the defaults, a
    pair exactly at the threshold has a one in eight million chance of sharing no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 5
    bits: int = 2
    seed: int = SEED

    @property
    def size(self) -> int:
        """The number of MinHash values in a sketch."""
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing and whitespace split.

        A text shorter than one shingle yields a single shingle of all its words. A text without words yields none.
        """
        words = EncodedWords.split(pc.ascii_lower(texts))
        # Right-pad each text with zeros so that short texts still form a full shingle.
        pad_length = self.shingle_words - 1
        hashes = np.insert(
            words.vocabulary_hashes()[words.codes],
            np.repeat(words.offsets[1:], pad_length),
            0,
        )
        shingles = np.zeros(len(hashes) - pad_length, np.uint64)
        for offset in range(self.shingle_words):
            shingles = splitmix64_mix(
                shingles + hashes[offset : offset + len(shingles)]
            )
        shingle_sets = []
        for index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            count = max(end - start - pad_length, end > start)
            padded_start = start + index * pad_length
            sorted_shingles = np.sort(shingles[padded_start : padded_start + count])
            shingle_sets.append(sorted_shingles[run_starts(sorted_shingles)])
        return shingle_sets

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's rehashed minimum under each permutation. All sets must be non-empty."""
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = lengths_to_offsets(np.fromiter(map(len, shingle_sets), np.int64))[:-1]
        factors = (
            splitmix64_mix(
                np.arange(self.size, dtype=np.uint64) + np.uint64(self.seed << 32)
            ).astype(np.uint32)
            | 1
        )
        minima = np.empty((self.size, len(shingle_sets)), np.uint32)
        permuted = np.empty_like(values)
        for factor, row in zip(factors, minima):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts, out=row
            )
        return splitmix64_mix(np.ascontiguousarray(minima.T, np.uint64))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH key per sketch and band, hashed from the band index and its full-width MinHash values."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = splitmix64_mix(keys + minima[:, row :: self.rows])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each sketch's MinHash values into 64-bit words, grouped by bit plane."""
        planes = np.zeros(
            (len(minima), self.bits, math.ceil(self.size / 64) * 64), np.uint8
        )
        for bit in range(self.bits):
            planes[:, bit, : self.size] = minima >> bit & 1
        return np.packbits(planes, axis=2).view(np.uint64).reshape(len(minima), -1)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity of the ``left`` (rows) and ``right`` (columns) signatures.

        The estimate is corrected for random collisions between the low bits of different MinHash values.
        """
        words_per_plane = left.shape[1] // self.bits
        mismatches = np.zeros((len(left), len(right)), np.uint16)
        for word in range(words_per_plane):
            planes = (
                left[:, index, None] ^ right[:, index]
                for index in range(word, left.shape[1], words_per_plane)
            )
            mismatches += np.bitwise_count(functools.reduce(np.bitwise_or, planes))
        return self._corrected(mismatches)

    @functools.cached_property
    def least_estimate(self) -> float:
        """The minimum estimate for a pair to be verified exactly, derived from the binomial tail at the threshold."""
        p_mismatch = (1 - self.threshold) * (1 - 2.0**-self.bits)
        counts = range(self.size, -1, -1)
        pmf = (
            math.comb(self.size, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (self.size - k)
            for k in counts
        )
        return self._corrected(
            next(
                n
                for n, tail in zip(counts, accumulate(pmf))
                if tail > ESTIMATE_MISS_RATE
            )
        )

    def reaches_threshold(
        self, intersections: np.ndarray, unions: np.ndarray
    ) -> np.ndarray:
        """Check whether the exact Jaccard similarity meets the threshold, using integers to avoid rounding."""
        threshold = as_fraction(self.threshold)
        return intersections * threshold.denominator >= unions * threshold.numerator

    def _corrected(self, mismatches: np.ndarray | int) -> np.ndarray | float:
        return 1 - mismatches / (self.size * (1 - 2.0**-self.bits))
