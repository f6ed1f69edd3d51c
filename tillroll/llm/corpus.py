"""Utilities for reading document tables, building row keys, and dropping or replicating rows.

A document table has ``doc_id`` and ``text`` columns and may have others. Ids may be null or duplicated.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import stage_lookup
from tillroll.parallel import get_shuffle_partitions, repartition_for_parsing
from tillroll.sources.files import MissingInputError, join_path, exists

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPIES_PER_CHUNK = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    path = join_path(data_dir, f"{name}.parquet")
    if not exists(spark, path):
        raise MissingInputError(f"Missing input: {data_dir} has no {name}.parquet.")
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return repartition_for_parsing(read_table(spark, data_dir, "documents"), "doc_id")


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def row_key(documents: DataFrame) -> Column:
    """Build the struct key ``doc``, which is equal only for duplicate rows and sorts by ``doc_id`` with nulls last.

    Rows that share an id are distinguished by a content hash, so the key is stable across scans and retries.
    """
    content_hash = F.xxhash64(
        "text", F.to_json(_as_struct(documents, without={"text"}))
    )
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), doc_id(), content_hash.alias("content")
    ).alias("doc")


def row_struct(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the columns into a single ``row`` struct to avoid name collisions with intermediate columns."""
    return _as_struct(df, without).alias("row")


def replicate_rows(documents: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Replicate or drop rows to match their target counts, which may be zero.

    ``target_counts`` holds the :func:`row_key` ``doc``, the row's current count in ``documents`` (``copies``) and its
    target (``wanted``). Only changed counts are joined, so the text is not shuffled as long as they can be broadcast.
    """
    changes = stage_lookup(
        target_counts.filter(F.col("copies") != F.col("wanted")).select(
            "doc", "copies", "wanted"
        )
    )
    keyed = documents.select(row_struct(documents), row_key(documents))
    # Split the target count evenly across a row's duplicates, then emit the remainder from just one of them.
    repeats = keyed.join(changes, "doc", "left").select(
        "row", F.expr("coalesce(wanted div copies, 1) AS times")
    )
    remainders = changes.select("doc", F.expr("wanted % copies AS times")).filter(
        "times > 0"
    )
    if not remainders.isEmpty():
        repeats = repeats.union(
            keyed.join(remainders, "doc").dropDuplicates(["doc"]).select("row", "times")
        )
    return repeats.select("row", F.expr("explode(array_repeat(0, int(times)))")).select(
        "row.*"
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows with a 1-based ``copy`` index. Large counts are split across tasks."""
    originals = df.withColumn("copy", F.lit(1).cast("bigint"))
    chunks = df.filter("copies > 1").withColumn(
        "run", F.expr(f"explode(sequence(2L, copies, {_COPIES_PER_CHUNK}L))")
    )
    index = F.expr(
        f"explode(sequence(run, least(run + {_COPIES_PER_CHUNK - 1}, copies)))"
    )
    return originals.union(
        chunks.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("copy", index)
        .drop("run")
    )


def _as_struct(df: DataFrame, without: Collection[str]) -> Column:
    quoted_names = (
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in without
    )
    return F.struct(*quoted_names)
