"""Histogram sort: a global sort into equal-weight partitions that shuffles each row once (Kale and Krishnan, 1993).

Candidate boundaries are scored by their exact cumulative weight, computed on a keys-only table, and refined until each
splitter is within tolerance of its target. The histogram also gives each partition's offset, so global ranks and
running totals need no second shuffle. Only a few counts per partition are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import stage, temporary_stages

PROBES_PER_SPLITTER = 16
# Allowed imbalance, as a fraction of one partition. Partitions only need to balance task load approximately.
PART_TOLERANCE = 0.2
# A key is treated as a three-word integer: major, minor and salt. Only hot keys are salted; otherwise the salt is 0.
_WORD_BITS = 64
_WORD_DIGITS = 16
_KEY_DIGITS = 3 * _WORD_DIGITS
_BITS_BELOW_MAJOR = 2 * _WORD_BITS


class Splitter(NamedTuple):
    """A partition's inclusive lower bound, with the count and total weight of all rows below it.

    ``crowded_key`` is set to the hot key if the splitter misses its target because it falls among that key's rows.
    """

    key: int
    rows_below: int
    weight_below: int
    crowded_key: int | None = None


class _Bucket(NamedTuple):
    lowest: int
    highest: int
    rows: int
    weight: int
    heaviest_row: int


def sort_key(major: Column, minor: Column) -> Column:
    """Build the ``key`` column: two longs encoded as a hex string that sorts in unsigned numeric order.

    Rows with the same ``major`` value form a group, which is kept in one partition where possible.
    """
    return F.concat(_long_to_hex(major), _long_to_hex(minor)).alias("key")


def histogram_sort(
    df: DataFrame, tolerances: Sequence[float], restart_every: int | None = None
) -> DataFrame:
    """Sort rows by :func:`sort_key` into partitions of roughly equal total ``weight``. Weights must be positive.

    N tolerances give N splitters and N + 1 partitions. Adds ``part`` and the running totals ``rows_before`` and
    ``weight_before``, which are global or reset every ``restart_every`` partitions. The order of equal keys is
    undefined. Hot keys that push a splitter out of tolerance are salted so that their rows can span partitions.
    """
    df, splitters = _with_splitters(df, tolerances)
    assigned = df.withColumn(
        "part", _bucket_index([splitter.key for splitter in splitters])
    )
    preceding_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_total(value: Column, splitter_totals: list[int]) -> Column:
        totals = [0, *splitter_totals]
        reset_interval = restart_every or len(splitters) + 1
        offsets = [
            total - totals[partition - partition % reset_interval]
            for partition, total in enumerate(totals)
        ]
        partition_offset = _literal_array(offsets).cast("array<bigint>")[F.col("part")]
        return partition_offset + F.coalesce(
            F.sum(value).over(preceding_window), F.lit(0)
        )

    return assigned.repartitionById(len(splitters) + 1, "part").withColumns(
        {
            "rows_before": running_total(
                F.lit(1), [splitter.rows_below for splitter in splitters]
            ),
            "weight_before": running_total(
                F.col("weight"), [splitter.weight_below for splitter in splitters]
            ),
        }
    )


def find_splitters(keys: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Find boundaries for equal-weight partitions, each within its tolerance (a fraction of one partition's weight).

    A splitter can exceed its tolerance only if its target falls within a single key, or within a group that weighs no
    more than the maximum row weight. It then uses the nearer edge of that key or group.
    """
    num_partitions = len(tolerances) + 1
    probes = _probes_between(
        0, 16**_KEY_DIGITS - 1, num_partitions * PROBES_PER_SPLITTER
    )
    while buckets := _build_histogram(keys, sorted(probes)):
        edges = [*(bucket.lowest for bucket in buckets), buckets[-1].highest + 1]
        cum_rows = list(accumulate((bucket.rows for bucket in buckets), initial=0))
        cum_weights = list(accumulate((bucket.weight for bucket in buckets), initial=0))
        max_row_weight = max(bucket.heaviest_row for bucket in buckets)
        splitters = []
        buckets_to_refine = Counter()
        probes = set()
        for splitter_number, tolerance in enumerate(tolerances, 1):
            target = cum_weights[-1] * splitter_number / num_partitions
            index = bisect_right(cum_weights, target) - 1
            nearest = (
                index
                if target - cum_weights[index] <= cum_weights[index + 1] - target
                else index + 1
            )
            bucket, splitter = buckets[index], Splitter(
                edges[nearest], cum_rows[nearest], cum_weights[nearest]
            )
            probes.update(edges[index : index + 2])
            exceeds_tolerance = (
                abs(cum_weights[nearest] - target)
                > tolerance * cum_weights[-1] / num_partitions
            )
            if exceeds_tolerance and _is_splittable(bucket, max_row_weight):
                if bucket.lowest < bucket.highest:
                    buckets_to_refine[bucket] += 1
                else:
                    splitter = splitter._replace(crowded_key=bucket.lowest)
            splitters.append(splitter)
        if not buckets_to_refine:
            return splitters
        for bucket, num_targets in buckets_to_refine.items():
            probes |= _probes_between(
                bucket.lowest, bucket.highest, num_targets * PROBES_PER_SPLITTER
            )
    return [Splitter(0, 0, 0)] * len(tolerances)


def _with_splitters(
    df: DataFrame, tolerances: Sequence[float]
) -> tuple[DataFrame, list[Splitter]]:
    """Return the rows with hot keys salted, and their splitters. Salts are staged so task retries see the same ones."""
    with temporary_stages(df.sparkSession) as stage_result:
        keys = stage(df.select("key", "weight"))
        splitters = find_splitters(keys, tolerances)
        hot_keys = {splitter.crowded_key for splitter in splitters} - {None}
        if not hot_keys:
            return df, splitters
        is_hot_key = F.col("key").isin(
            [_int_to_key(key)[:-_WORD_DIGITS] for key in hot_keys]
        )
        salt = _long_to_hex(F.xxhash64(F.monotonically_increasing_id()))
        salted = stage_result(
            df.filter(is_hot_key).withColumn("key", F.concat("key", salt))
        )
        df, keys = (
            table.filter(~is_hot_key).union(salted.select(*table.columns))
            for table in (df, keys)
        )
        return df, find_splitters(keys, tolerances)


def _is_splittable(bucket: _Bucket, max_row_weight: int) -> bool:
    is_single_group = (
        bucket.lowest >> _BITS_BELOW_MAJOR == bucket.highest >> _BITS_BELOW_MAJOR
    )
    return bucket.rows > 1 and not (is_single_group and bucket.weight <= max_row_weight)


def _probes_between(min_key: int, max_key: int, count: int) -> set[int]:
    """Return evenly spaced keys in ``(min_key, max_key]``, on group boundaries unless the range is a single group."""
    shift = next(
        bits
        for bits in (_BITS_BELOW_MAJOR, _WORD_BITS, 0)
        if min_key >> bits < max_key >> bits
    )
    low, high = min_key >> shift, max_key >> shift
    return {(high - (high - low) * step // count) << shift for step in range(count)}


def _build_histogram(keys: DataFrame, probes: Sequence[int]) -> list[_Bucket]:
    grouped = keys.groupBy(_bucket_index(probes).alias("bucket"))
    buckets = grouped.agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("weight"), F.max("weight")
    ).collect()
    return sorted(
        _Bucket(_key_to_int(low), _key_to_int(high), *totals)
        for _, low, high, *totals in buckets
    )


def _bucket_index(bounds: Sequence[int]) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""
    # Strip trailing zeros so that bounds compare correctly with both salted and unsalted keys.
    hex_bounds = [
        _int_to_key(bound).rstrip("0") for bound in bounds if bound < 16**_KEY_DIGITS
    ]
    if not hex_bounds:
        return F.lit(0)
    lookup = _literal_array(hex_bounds)
    strides = [2**bit for bit in reversed(range(len(hex_bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(lookup, index + stride - 1) <= F.col("key"), index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _long_to_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), _WORD_DIGITS, "0")


def _key_to_int(key: str) -> int:
    return int(key.ljust(_KEY_DIGITS, "0"), 16)


def _int_to_key(key: int) -> str:
    return f"{key:0{_KEY_DIGITS}X}"


def _literal_array(values: Sequence) -> Column:
    """Return the values as a string array. Spark constant-folds the split into one literal, regardless of size."""
    return F.split(F.lit(",".join(map(str, values))), ",")
