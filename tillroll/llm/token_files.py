"""Store token ids in Arrow IPC files, giving trainers zero-copy random access to sequences without parsing.

Each file is a stream of record batches indexed by a footer. Each row is one sequence:

==================  ====================================================================
``input_ids``       fixed-size list of unsigned token ids, 16-bit if the vocabulary fits
``attention_mask``  fixed-size list of booleans, false for end-of-file padding
``doc_ends``        exclusive end offset of each document that ends in this sequence
``doc_ids``         the ids of those documents
==================  ====================================================================

Documents are stored contiguously and may span sequences, but not files. A Parquet manifest, which Spark commits last,
lists the files in order. Each task attempt writes to a unique file name, so orphaned files from failed or duplicate
attempts are never listed or read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import Batches, to_binary_array, iter_chunks, map_batches
from tillroll.llm.corpus import doc_id, text_or_empty
from tillroll.llm.tokenizing import Encoder
from tillroll.parallel import get_shuffle_partitions
from tillroll.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    MissingInputError,
    join_path,
    resolve_uri,
    is_write_complete,
    make_folder,
)

MANIFEST = "manifest.parquet"
TOKENS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = "file_number int, file_name string, sequences bigint, tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame, folder: str, encoder: Encoder, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize full texts, write the token ids to ``folder`` in ascending ``doc_id`` order and return the manifest.

    Each task streams one sorted range partition into one file. A null or empty text encodes to just the EOS token.
    Null ids sort last, rows with the same id are ordered by a hash of their text, and duplicate rows are preserved.
    Other columns are ignored. Empty input produces an empty manifest. The folder must not already contain a manifest.
    """
    spark = documents.sparkSession
    make_folder(spark, folder)
    order = (F.asc_nulls_last("doc_id"), "text_hash")
    texts = documents.select(doc_id(), text_or_empty()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    # Salt with the source partition id so heavily duplicated rows can be split across range partitions.
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *order, "origin"
    )
    partitioned = partitioned.sortWithinPartitions(*order).select("doc_id", "text")
    writer_kwargs = {
        "folder": resolve_uri(spark, folder),
        "encoder": encoder,
        "length": sequence_length,
    }
    manifest = map_batches(partitioned, _write_file, _MANIFEST_SCHEMA, **writer_kwargs)
    manifest.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        join_path(folder, MANIFEST)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``file_number``, ``file_name``, ``sequences``, ``tokens`` and ``start`` token offset."""
    if not is_write_complete(spark, join_path(folder, MANIFEST)):
        raise MissingInputError(f"Missing input: {folder} has no finished {MANIFEST}.")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(join_path(folder, MANIFEST))
    return manifest.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("file_number")) - F.col("tokens")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = read_manifest(spark, folder).repartitionById(
        get_shuffle_partitions(spark), "file_number"
    )
    return map_batches(
        manifest, _read_files, _DOCUMENT_SCHEMA, folder=resolve_uri(spark, folder)
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Does not require Spark; local files are memory-mapped."""

    def __init__(self, uri: str):
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        if not 0 <= index < self._reader.num_record_batches * self._batch_rows:
            raise IndexError(index)
        batch = self._reader.get_batch(index // self._batch_rows)
        row = index % self._batch_rows
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all sequences in order, as record batches."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class _SequenceBuffer:
    """Write buffer for token ids and their document boundaries."""

    def __init__(self, id_type: np.dtype, length: int, batch_rows: int):
        self.ids = np.empty(0, id_type)
        self._length = length
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "doc_ends": pa.list_(pa.int32()),
            "doc_ids": pa.list_(pa.int64()),
        }
        self.schema = pa.schema(
            fields, metadata={"sequences_per_batch": str(batch_rows)}
        )

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._ends = np.concatenate([self._ends, len(self.ids) + offsets[1:]])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.ids = np.concatenate([self.ids, token_ids])

    def take(self, token_count: int) -> pa.RecordBatch:
        """Remove the first ``token_count`` ids and return them as a batch of sequences, padding the last one."""
        padded = np.pad(self.ids[:token_count], (0, -token_count % self._length))
        list_offsets = np.searchsorted(
            self._ends, np.arange(0, len(padded) + 1, self._length), "right"
        )
        doc_count = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < token_count), self._length
            ),
            pa.ListArray.from_arrays(
                list_offsets,
                pa.array((self._ends[:doc_count] - 1) % self._length + 1, pa.int32()),
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:doc_count]),
        ]
        self.ids, self._ends, self._doc_ids = (
            self.ids[token_count:],
            self._ends[doc_count:] - token_count,
            self._doc_ids[doc_count:],
        )
        return pa.record_batch(columns, schema=self.schema)


def _write_file(
    batches: Batches, folder: str, encoder: Encoder, length: int
) -> Batches:
    chunks = iter_chunks(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    partition_id = TaskContext.get().partitionId()
    batch_rows = max(1, TOKENS_PER_BATCH // length)
    token_count = 0
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    buffer = _SequenceBuffer(encoder.id_type, length, batch_rows)
    file_system, path = fs.FileSystem.from_uri(join_path(folder, file_name))
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, buffer.schema
    ) as writer:
        for chunk in chain([first_chunk], chunks):
            token_ids, offsets = encoder.encode(chunk["text"])
            buffer.add(chunk["doc_id"], token_ids, offsets)
            token_count += len(token_ids)
            while len(buffer.ids) >= batch_rows * length:
                writer.write_batch(buffer.take(batch_rows * length))
        if len(buffer.ids):
            writer.write_batch(buffer.take(len(buffer.ids)))
    entry = {
        "file_name": [file_name],
        "sequences": [-(-token_count // length)],
        "tokens": [token_count],
    }
    yield pa.record_batch(
        {"file_number": pa.array([partition_id], pa.int32()), **entry}
    )


def _read_files(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        carryover_ids = np.empty(0, "<u4")
        for sequences in TokenFile(join_path(folder, entry["file_name"])).batches():
            token_ids = np.concatenate(
                [carryover_ids, sequences["input_ids"].flatten().to_numpy()]
            )
            row_starts = (
                sequences["doc_ends"].value_parent_indices().to_numpy()
                * sequences["input_ids"].type.list_size
            )
            offsets = np.append(
                0,
                len(carryover_ids)
                + row_starts
                + sequences["doc_ends"].flatten().to_numpy(),
            )
            yield pa.record_batch(
                {
                    "doc_id": sequences["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )
            start = start + offsets[-1]
            carryover_ids = token_ids[offsets[-1] :]
