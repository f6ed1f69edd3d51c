"""Utilities for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

import functools
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

import tillroll
from tillroll.sources.files import join_path, resolve_uri, write_bytes
from tillroll.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 * 2**20
CHUNK_ROWS = 10_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` on each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches, **kwargs), schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap Arrow batches at ``CHUNK_BYTES`` unless a limit is already set.

    Each task copies batches through off-heap buffers, which accumulate until the next JVM garbage collection.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


@functools.cache
def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so executors can import it without having it installed."""
    package_dir = Path(tillroll.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = join_path(new_scratch_path(spark), f"tillroll-{uuid.uuid4().hex}.zip")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(resolve_uri(spark, path))


def iter_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            remaining_bytes = offsets[-1] - offsets[start]
            target_bytes = remaining_bytes // max(
                round(remaining_bytes / chunk_bytes), 1
            )
            target_rows = (
                np.searchsorted(offsets, offsets[start] + target_bytes, "right")
                - 1
                - start
            )
            length = int(np.clip(target_rows, 1, CHUNK_ROWS))
            yield batch.slice(start, length)
            start += length
        # Arrow's allocator would otherwise retain several times the memory a chunk needs.
        pa.default_memory_pool().release_unused()


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the numeric column ``key``. The input must be sorted by that column."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise([*run_starts(keys), len(keys)]):
            if pending and keys[start] != current_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on runs of ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across tasks."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def find_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array for ``values``, returning a membership mask and the array indices of the matches."""
    indices = np.searchsorted(sorted_array, values)
    found = (
        sorted_array.take(indices, mode="clip") == values
        if len(sorted_array)
        else np.zeros(len(values), bool)
    )
    return found, indices[found]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array holding the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
