"""Pack documents into fixed-length training sequences, placing similar documents next to each other.

Each document's token counts are reduced to a few dimensions by a hash-based random projection, and the resulting
point is mapped to a Hilbert curve index. Documents are range-sorted by that index, concatenated and split at sequence
boundaries. Each text is tokenized once and its token ids are shuffled once.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    to_binary_array,
    iter_chunks,
    map_batches,
    run_starts,
    splitmix64_mix,
)
from tillroll.llm.corpus import doc_id, text_or_empty
from tillroll.llm.histogram_sort import PART_TOLERANCE, histogram_sort, sort_key
from tillroll.llm.tokenizing import Encoder
from tillroll.parallel import get_shuffle_partitions
from tillroll.sources.scratch import stage

SEQUENCE_LENGTH = 4096
_KEY_BITS = 62
_CURVE_KEYED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents and split them into segments that fill sequences. Only the final sequence may be partial.

    Each segment has its document's ``doc_id``, ``doc_tokens``, ``curve_key`` and ``doc_rank`` in curve order, its
    ``start`` in the document and ``length``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian integers of the encoder's dtype. ``dimensions`` must be between 2 and 8.

    A null or empty text encodes to just the EOS token, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with null ids. ``doc_rank`` distinguishes such rows, and large groups of them are
    spread across tasks. Ties on the curve key are broken by a hash of id and length. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    if not 2 <= dimensions <= 8:
        raise ValueError("The curve must have 2 to 8 dimensions.")
    texts = documents.select(doc_id(), text_or_empty())
    encoded = stage(
        map_batches(
            texts,
            _encode_with_curve_keys,
            _CURVE_KEYED_SCHEMA,
            encoder=encoder,
            dimensions=dimensions,
        )
    )
    key = sort_key(F.col("curve_key"), F.xxhash64("doc_id", "doc_tokens"))
    tolerances = [PART_TOLERANCE] * (get_shuffle_partitions(documents.sparkSession) - 1)
    sorted_docs = histogram_sort(
        encoded.withColumns({"key": key, "weight": F.col("doc_tokens")}), tolerances
    )

    doc_start = F.col("weight_before")
    doc_end = F.col("weight_before") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(sequence_length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    bytes_per_token = encoder.id_type.itemsize
    return sorted_docs.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        "doc_tokens",
        "curve_key",
        F.col("rows_before").alias("doc_rank"),
        start.alias("start"),
        length.alias("length"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        F.substring("ids", start * bytes_per_token + 1, length * bytes_per_token).alias(
            "ids"
        ),
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its segments' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def project_documents(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Project documents into the unit cube so that those with similar token distributions are close together.

    The square roots of the relative token frequencies form a unit vector. Each token's hash defines a direction. The
    weighted sum of these directions is approximately normal, and the logistic function spreads it across the cube.
    """
    hashes = splitmix64_mix(
        np.arange(1, int(token_ids.max()) + 2, dtype=np.uint64)
    ).astype("<u8")
    # Use one hash byte per dimension, standardized to mean 0 and variance 1.
    directions = (hashes.view(np.uint8).reshape(-1, 8)[:, :dimensions] - 127.5) / 73.9
    points = np.empty((len(offsets) - 1, dimensions))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        tokens = np.sort(token_ids[start:end])
        run_offsets = run_starts(tokens)
        frequencies = np.diff(run_offsets, append=len(tokens)) / len(tokens)
        points[row] = np.sqrt(frequencies) @ directions.take(
            tokens[run_offsets], axis=0
        )
    return 1 / (1 + np.exp(-1.7 * points))


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_set = axis & mask != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    # The axes now hold the Gray code of the index. Interleave their bits and decode it.
    keys = np.zeros(len(coordinates), np.int64)
    for mask in bit_masks:
        for axis in axes:
            keys = keys << 1 | (keys & 1) ^ (axis & mask != 0)
    return keys


def _encode_with_curve_keys(
    batches: Batches, encoder: Encoder, dimensions: int
) -> Batches:
    bits = _KEY_BITS // dimensions
    for chunk in iter_chunks(batches):
        token_ids, offsets = encoder.encode(chunk["text"])
        coordinates = project_documents(token_ids, offsets, dimensions) * (2**bits - 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "curve_key": hilbert_keys(coordinates, bits),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets),
            }
        )
