"""Feature standardization and principal component analysis (PCA).

Fitting is a single aggregation whose size depends only on the number of features; transforming is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is floating-point noise caused by summation order.
_NOISE_TOLERANCE = 1e-12
_LOADING_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ScalingStats:
    """Mean and population standard deviation of each feature over ``row_count`` rows."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    row_count: int

    def z_scores(self) -> list[Column]:
        """Return a z-score column ``z_<feature>`` for each feature. Constant features map to 0."""
        return [
            F.expr(f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D").alias(
                f"z_{name}"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components by descending variance; each row of ``loadings`` is a unit vector over ``columns``."""

    columns: tuple[str, ...]
    variances: np.ndarray
    loadings: np.ndarray

    def explained(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-component and cumulative explained variance ratios; both are empty if total variance is 0."""
        cumulative_variance = np.cumsum(self.variances)
        if cumulative_variance[-1] == 0:
            return np.empty(0), np.empty(0)
        return (
            self.variances / cumulative_variance[-1],
            cumulative_variance / cumulative_variance[-1],
        )

    def count_for(self, target_ratio: float) -> int:
        """Return the minimum number of leading components that explain more than ``target_ratio`` of the variance."""
        _, cumulative_ratios = self.explained()
        return min(
            int(np.sum(cumulative_ratios <= target_ratio)) + 1, len(cumulative_ratios)
        )

    def scores(self) -> list[Column]:
        """Return the component score columns ``pc1``, ``pc2`` and so on."""
        return [
            F.expr(
                " + ".join(
                    f"{name} * {weight!r}D"
                    for name, weight in zip(self.columns, component)
                )
            ).alias(f"pc{number}")
            for number, component in enumerate(self.loadings.tolist(), start=1)
        ]


def fit_scaling(df: DataFrame, features: Sequence[str]) -> ScalingStats:
    """Compute the mean and population standard deviation of each feature. Feature values must not be null."""
    stats = df.selectExpr(
        "count(*) AS row_count",
        f"array({', '.join(f'coalesce(avg({name}), 0)' for name in features)}) AS means",
        f"array({', '.join(f'coalesce(stddev_pop({name}), 0)' for name in features)}) AS deviations",
    ).first()
    stddevs = (
        stddev if stddev > _NOISE_TOLERANCE * abs(mean) else 0.0
        for mean, stddev in zip(stats.means, stats.deviations)
    )
    return ScalingStats(
        tuple(features), tuple(stats.means), tuple(stddevs), stats.row_count
    )


def fit_components(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
    """Fit PCA on centred columns. Each component is signed so that its largest-magnitude loading is positive."""
    upper_indices = np.triu_indices(len(columns))
    covariance_exprs = (
        f"coalesce(avg({columns[i]} * {columns[j]}), 0)" for i, j in zip(*upper_indices)
    )
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = df.selectExpr(*covariance_exprs).first()

    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    variances = variances[::-1].clip(min=0)
    loadings = eigenvectors.T[::-1]
    magnitudes = np.abs(loadings)
    max_loading_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _LOADING_TIE_TOLERANCE,
        axis=1,
    )
    signs = np.sign(loadings[np.arange(len(columns)), max_loading_indices])
    return PrincipalComponents(tuple(columns), variances, loadings * signs[:, None])
