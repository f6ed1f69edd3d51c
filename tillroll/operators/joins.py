"""Broadcast and salted joins between a large table with potentially skewed join keys and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED
from tillroll.parallel import get_shuffle_partitions
from tillroll.sources.files import estimate_size_bytes
from tillroll.sources.scratch import create_local_dataframe, stage

BROADCAST_LIMIT_SETTING = "spark.tillroll.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
# Per-row overhead in a broadcast hash table: offsets, padding, a copy of the key and the hash slot.
_BROADCAST_ROW_BYTES = 128

HOT_KEY_ROWS = 20_000
SAMPLE_SHARE = 0.001
# A key is hot once it reaches 1/4 of the mean partition size, and is then salted into buckets of 1/16 of that size.
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a table's stored size is within the broadcast limit."""
    return estimate_size_bytes(df) <= _broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the broadcast limit. Larger tables fall back to a shuffle join.

    Intended for stored product or rule tables, which are worth broadcasting even above Spark's own threshold to
    avoid shuffling order lines or carts.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def stage_lookup(rows: DataFrame) -> DataFrame:
    """Stage rows without compression, and add a broadcast hint if the uncompressed size is within the limit."""
    return broadcast_if_small(stage(rows, compressed=False))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, otherwise a salted join. Both tolerate key skew in ``rows``."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def measured_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, but stage and measure the lookup first. Use for lookups that grow with the input.

    Repeated strings take many times more memory than their compressed file size suggests.
    """
    staged = stage(lookup, compressed=False)
    if is_broadcastable(staged) and estimate_size_bytes(
        staged
    ) + staged.count() * _BROADCAST_ROW_BYTES <= _broadcast_limit(staged):
        return rows.join(F.broadcast(staged), list(keys), how)
    return salted_join(rows, staged, keys, how, always_shuffle=True)


def shuffled_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a salted shuffle join, so both sides stay on the executors and need no staging or size estimate."""
    return salted_join(rows, lookup, keys, how, always_shuffle=True)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect hot keys from a sample, and map each key's hash to the number of salt buckets it needs.

    A hot key has about :data:`HOT_KEY_ROWS` rows or more, and a share so large that only a few per partition qualify.
    Streaming DataFrames cannot be sampled and return no hot keys; join them with large tables per micro-batch.
    """
    if rows.isStreaming:
        return {}
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    max_keys = _HOT_KEYS_PER_PARTITION * num_partitions
    counts = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .sample(SAMPLE_SHARE, SEED)
        .rollup("key")
        .count()
    )
    top_counts = dict(
        counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_SHARE)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    total = top_counts.pop(None, 0)
    num_salts = _SALTS_PER_PARTITION * num_partitions
    return {
        key: math.ceil(num_salts * count / total)
        for key, count in top_counts.items()
        if count * max_keys >= total
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: Mapping[int, int] | None = None,
    always_shuffle: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting each hot key to spread its rows across tasks.

    Only lookup rows with hot keys are replicated; without hot keys this is a plain join. The choice of hot keys never
    affects the result. They are detected from ``rows`` unless ``hot_keys`` is given. ``always_shuffle`` prevents
    Spark from broadcasting a side whose size is underestimated because of compression.
    """

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return left.join(
            right.hint("merge") if always_shuffle else right, list(on), how
        )

    hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return join(rows, lookup, *keys)
    salt_counts = F.broadcast(
        create_local_dataframe(
            rows.sparkSession, hot_keys.items(), "_hot_key bigint, _salts int"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted, replicated = (
        df.join(salt_counts, F.xxhash64(*keys) == F.col("_hot_key"), "left")
        for df in (rows, lookup)
    )
    # The partition ID spreads duplicate rows across salts. Unlike a random salt, it is stable across task retries.
    salted = salted.select(
        *rows.columns,
        F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts).alias("_salt"),
    )
    replicated = replicated.select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return join(salted, replicated, *keys, "_salt").drop("_salt")


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
