"""Deterministic uniform sampling with an exact sample size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED, uniform
from tillroll.sources.scratch import stage

# Margin on each side of the expected cutoff, in standard deviations. Exceeded in fewer than 1 in 10**13 samples.
HEADROOM = 8


def sample_exactly(
    df: DataFrame,
    key: str,
    sample_size: int,
    seed: int = SEED,
    total: int | None = None,
    estimate: float | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows (all, if fewer) without replacement, by smallest random draw on the unique ``key``.

    Rows with large draws are filtered out during the scan. This needs a row count, which is computed unless ``total``
    or ``estimate`` is given. An underestimate only retains more candidates; an overestimate can cost another scan.
    """
    if sample_size <= 0:
        return df.limit(0)
    draw = uniform(key, seed)
    target_count = sample_size + _sampling_margin(sample_size)
    fraction = target_count / max(total or estimate or df.count(), 1)
    while True:
        candidates = stage(df.filter(draw < fraction))
        candidate_count = candidates.count()
        if candidate_count > sample_size:
            return _select_smallest_draws(
                candidates, key, draw, sample_size, candidate_count / min(fraction, 1)
            )
        if fraction >= 1 and candidate_count < min(sample_size, total or 0):
            raise ValueError(f"There are fewer rows than the stated total of {total}.")
        if fraction >= 1 or candidate_count == sample_size:
            return candidates
        fraction *= 2 * target_count / max(candidate_count, 1)


def _select_smallest_draws(
    df: DataFrame, key: str, draw: Column, sample_size: int, density: float
) -> DataFrame:
    """Select the rows with the smallest draws, sorting only those near the expected cutoff ``sample_size / density``."""
    sort_key = F.struct(draw.alias("draw"), F.col(key).alias("key"))
    margin = _sampling_margin(sample_size)
    while True:
        is_below_lower_bound = draw < (sample_size - margin) / density
        boundary_keys = F.sort_array(
            F.collect_list(
                F.when(
                    ~is_below_lower_bound & (draw < (sample_size + margin) / density),
                    sort_key,
                )
            )
        )
        (cutoff,) = df.agg(
            F.get(
                boundary_keys,
                (sample_size - 1 - F.count_if(is_below_lower_bound)).cast("int"),
            )
        ).first()
        if cutoff is not None:
            return df.filter(
                sort_key
                <= F.struct(
                    F.lit(cutoff.draw).alias("draw"), F.lit(cutoff.key).alias("key")
                )
            )
        margin *= 2


def _sampling_margin(sample_size: int) -> float:
    return HEADROOM * (math.sqrt(sample_size) + HEADROOM)
