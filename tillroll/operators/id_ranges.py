"""Filter a large table by a small set of IDs, using predicate pushdown to avoid a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage

MAX_RANGES = 64
_BUCKETS = 4096


def filter_by_ids(df: DataFrame, target_ids: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose integer ``key`` occurs in ``target_ids``.

    A few range predicates covering the IDs are pushed down, so scans of Parquet files roughly sorted by ID skip all
    other row groups and pages. If the IDs are small enough to broadcast, the semi join needs no shuffle.
    """
    ids = stage(target_ids.select(key).dropna().distinct())
    return df.filter(_in_covering_ranges(ids, key)).join(
        broadcast_if_small(ids), key, "left_semi"
    )


def _in_covering_ranges(ids: DataFrame, key: str) -> Column:
    """Build a predicate of ranges covering all IDs, split at the largest gaps so outliers do not widen a range."""
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return F.lit(False)
    buckets = ids.groupBy(F.expr(f"{key} DIV {(max_id - min_id) // _BUCKETS + 1}")).agg(
        F.min(key), F.max(key)
    )
    _, lows, highs = zip(*sorted(buckets.collect()))
    split_points = sorted(
        sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
            : MAX_RANGES - 1
        ]
    )
    ranges = zip([0, *split_points], [*split_points, len(lows)])
    return F.expr(
        " OR ".join(
            f"({key} >= {lows[start]} AND {key} <= {highs[end - 1]})"
            for start, end in ranges
        )
    )
