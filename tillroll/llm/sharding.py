"""Partition documents into shards of equal byte size with a histogram sort, using only DataFrame functions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED
from tillroll.llm.corpus import row_struct, text_or_empty
from tillroll.llm.histogram_sort import PART_TOLERANCE, histogram_sort, sort_key
from tillroll.parallel import get_shuffle_partitions


def assign_shards(
    documents: DataFrame, shard_count: int, tolerance: float = 0.002, seed: int = SEED
) -> DataFrame:
    """Add each document's ``size`` (UTF-8 bytes plus 1) and its zero-based ``shard`` and ``slot`` within that shard.

    Documents are sorted by a seeded hash of their text, then by a hash of their id, so the order is pseudorandom and
    identical texts are adjacent. A group of identical texts is split only if it is larger than the largest document
    and a shard boundary could not otherwise fall within ``tolerance``, a fraction of the mean shard size. Each shard
    is sorted by multiple tasks, so a low shard count does not limit parallelism.

    Null text is treated as empty, and a null id as an ordinary id. Rows with the same id and text get consecutive
    slots, and large groups of them are split like any other group. Documents are never split, so one larger than a
    shard can leave other shards empty. Other columns are preserved, but existing ``size``, ``shard`` and ``slot``
    columns are replaced. Empty input returns an empty DataFrame.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    partitions_per_shard = math.ceil(
        get_shuffle_partitions(documents.sparkSession) / shard_count
    )
    tolerances = [
        (
            PART_TOLERANCE
            if splitter % partitions_per_shard
            else tolerance * partitions_per_shard
        )
        for splitter in range(1, shard_count * partitions_per_shard)
    ]
    keyed_docs = documents.select(
        row_struct(documents, without={"size", "shard", "slot"}),
        sort_key(F.xxhash64(F.lit(seed), text_or_empty()), F.xxhash64("doc_id")),
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("weight"),
    )
    return histogram_sort(
        keyed_docs, tolerances, restart_every=partitions_per_shard
    ).select(
        "row.*",
        F.col("weight").alias("size"),
        F.floor(F.col("part") / partitions_per_shard).cast("int").alias("shard"),
        F.col("rows_before").alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write sharded documents to a new directory as Parquet partitioned by ``shard``, then read them back."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
