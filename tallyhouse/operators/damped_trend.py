"""Exponential smoothing with a damped additive trend (Gardner and McKenzie, 1985), per series.

Spark aggregates each series (one point per year) into an array, and executors fit them in batches.
Smoothing parameters are chosen by grid search. At each grid point the prediction errors are linear
in the initial level and trend, so the optimal initial state is an exact least-squares solution.
"""

import itertools
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHAS = (0.2, 0.35, 0.5, 0.65, 0.8, 1.0)
BETAS = (0.05, 0.2, 0.5, 0.8)
PHIS = (0.8, 0.9, 0.98, 0.995)
FIT_COLUMNS = ["alpha", "beta", "phi", "start_level", "start_trend", "sse"]
SERIES_PER_BATCH = 256


def _smooth(points: Iterable, level, trend, alpha, beta, phi):
    """Return one-step-ahead errors and the final level and trend. Supports NumPy broadcasting."""
    errors = []
    for point in points:
        damped = phi * trend
        error = point - (level + damped)
        level = level + damped + alpha * error
        trend = damped + alpha * beta * error
        errors.append(error)
    return errors, level, trend


def _dot(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    return sum(a * b for a, b in zip(left, right, strict=True))


def _fit(series: np.ndarray, horizon: int) -> np.ndarray:
    """Fit a batch of equal-length series, one per row. Each row is fitted independently."""
    grid = np.array(list(itertools.product(ALPHAS, BETAS, PHIS))).T
    first_values = series[:, 0]
    errors, *_ = _smooth((series.T - first_values)[:, :, None], 0.0, 0.0, *grid)
    level_coefs, *_ = _smooth(np.zeros(series.shape[1]), 1.0, 0.0, *grid)
    trend_coefs, *_ = _smooth(np.zeros(series.shape[1]), 0.0, 1.0, *grid)

    ll = _dot(level_coefs, level_coefs)
    lt = _dot(level_coefs, trend_coefs)
    tt = _dot(trend_coefs, trend_coefs)
    le = _dot(level_coefs, errors)
    te = _dot(trend_coefs, errors)
    levels = (lt * te - tt * le) / (ll * tt - lt * lt)
    trends = (lt * le - ll * te) / (ll * tt - lt * lt)
    best_idx = (_dot(errors, errors) + levels * le + trends * te).argmin(axis=1)

    row_idx = np.arange(len(series))
    alpha, beta, phi = grid[:, best_idx]
    initial_state = first_values + levels[row_idx, best_idx], trends[row_idx, best_idx]
    residuals, level, trend = _smooth(series.T, *initial_state, alpha, beta, phi)
    damping_sums = itertools.accumulate(
        itertools.accumulate([phi] * horizon, np.multiply)
    )
    forecasts = [level + trend * damping_sum for damping_sum in damping_sums]
    return np.column_stack(
        [alpha, beta, phi, *initial_state, _dot(residuals, residuals), *forecasts]
    )


def fit_damped_trend(series: Column, horizon: int) -> Column:
    """Fit a damped trend model to an array column with at least two doubles per row.

    Returns a struct of ``FIT_COLUMNS`` and ``forecast_1`` through ``forecast_<horizon>``.
    """
    columns = [*FIT_COLUMNS, *(f"forecast_{step + 1}" for step in range(horizon))]

    @pandas_udf(", ".join(f"{name} double" for name in columns))
    def fit_batch(batch: pd.Series) -> pd.DataFrame:
        arrays = batch.to_numpy()
        lengths = batch.map(len).to_numpy()
        fits = np.empty((len(batch), len(columns)))
        for length in np.unique(lengths):
            same_length_idx = np.flatnonzero(lengths == length)
            for chunk_idx in np.array_split(
                same_length_idx, len(same_length_idx) // SERIES_PER_BATCH + 1
            ):
                fits[chunk_idx] = _fit(np.stack(arrays[chunk_idx]), horizon)
        return pd.DataFrame(fits, columns=columns)

    return fit_batch(series)
