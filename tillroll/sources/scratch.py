"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.files import SUCCESS_MARKER_OPTIONS, ManagedFolder, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]

_NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, False)
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": False}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def stage(rows: DataFrame, compressed: bool = True) -> DataFrame:
    """Materialize ``rows`` in the shared folder and return a DataFrame backed by the written files.

    This truncates the lineage, tolerates executor loss, and gives the planner accurate size statistics, so joins
    broadcast a staged table if it is small and shuffle it otherwise. Disable compression for repetitive data that
    may be broadcast, so that its size on disk is close to its size in memory.
    """
    return _store(rows, _temporary_folder.get(), compressed)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stage]:
    """Delete tables staged within the context on exit. Yields a :func:`stage` function for results that must outlive it."""
    outer_folder = _temporary_folder.get()
    folder = ManagedFolder(spark, new_scratch_path(spark))
    token = _temporary_folder.set(folder.path)
    try:
        yield lambda rows: _store(rows, outer_folder)
    finally:
        _temporary_folder.reset(token)
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for repeated scans within the context. Unpersists on exit unless it was already cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    return join_path(
        _get_application_folder(spark, shared_root(spark)), uuid.uuid4().hex
    )


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured, except in local mode, which defaults to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _store(rows: DataFrame, folder: str | None, compressed: bool = True) -> DataFrame:
    path = (
        join_path(folder, uuid.uuid4().hex)
        if folder
        else new_scratch_path(rows.sparkSession)
    )
    rows.write.options(
        **_NO_SUCCESS_MARKER_OPTIONS, **({} if compressed else _UNCOMPRESSED_OPTIONS)
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    folder = ManagedFolder(spark, join_path(root, f"tillroll-{uuid.uuid4().hex}"))
    folder.remove_at_exit()
    return folder.path
