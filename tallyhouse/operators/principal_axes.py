"""Principal component analysis (PCA) of a few features, using a single covariance aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, covar_pop


@dataclass(frozen=True)
class Axis:
    """A unit vector of loadings and its explained variance ratio (None if total variance is 0)."""

    loadings: dict[str, float]
    explained_ratio: float | None

    def coordinate(self) -> Column:
        """Project the row onto this axis. The features must be centred."""
        return sum(col(name) * loading for name, loading in self.loadings.items())


def principal_axes(df: DataFrame, features: Sequence[str]) -> list[Axis]:
    """Return all axes by descending variance, each oriented so its largest loading is positive."""
    pairs = list(zip(*np.tril_indices(len(features)), strict=True))
    moments = df.agg(*(covar_pop(features[a], features[b]) for a, b in pairs)).first()
    covariance = np.zeros((len(features), len(features)))
    covariance[np.tril_indices(len(features))] = [moment or 0.0 for moment in moments]

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    total_var = covariance.trace()
    axes = []
    for variance, vector in zip(eigenvalues[::-1], eigenvectors.T[::-1], strict=True):
        # Round so that loadings differing only by floating-point error tie and the first is chosen.
        top_loading = vector[np.abs(vector).round(12).argmax()]
        loadings = dict(
            zip(features, (vector * np.sign(top_loading)).tolist(), strict=True)
        )
        axes.append(
            Axis(loadings, float(max(variance, 0.0) / total_var) if total_var else None)
        )
    return axes
