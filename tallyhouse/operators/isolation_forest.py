"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Spark samples rows for each tree and fits the trees in parallel. The fitted forest has a fixed size
and is serialized with the scoring UDF, which is vectorized over Arrow batches. Sampling is based
on row key hashes, so the forest does not depend on how the input is partitioned.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pandas_udf,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.operators.checkpoints import Checkpoint

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees use a complete binary heap layout: node 1 is the root and node n has children 2n and 2n + 1.
# Unsplit nodes route every row left. Path lengths are normalized by the expected path length.
TREE_DDL = (
    "tree int, split_feature array<int>, split_value array<double>, path array<double>"
)


def _expected_path_length(size: int) -> float:
    """Return the expected depth at which a point is isolated in a sample of ``size`` points."""
    return 2 * sum(1 / count for count in range(2, size + 1))


def _grow_tree(points: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    first_leaf = 2 ** math.ceil(math.log2(max(len(points), 2)))
    split_feature = np.zeros(first_leaf, np.int32)
    split_value = np.full(first_leaf, np.inf)
    path_lengths = np.zeros(first_leaf)
    stack = [(1, points)]
    while stack:
        node, node_points = stack.pop()
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if node >= first_leaf or not splittable_features.size:
            leftmost_leaf = node << (first_leaf.bit_length() - node.bit_length())
            path_lengths[leftmost_leaf - first_leaf] = (
                node.bit_length() - 1 + _expected_path_length(len(node_points))
            )
            continue
        feature = splittable_features[rng.integers(splittable_features.size)]
        threshold = rng.uniform(low[feature], np.nextafter(high[feature], low[feature]))
        split_feature[node], split_value[node] = feature, threshold
        right_mask = node_points[:, feature] > threshold
        stack += [
            (2 * node, node_points[~right_mask]),
            (2 * node + 1, node_points[right_mask]),
        ]
    return [
        split_feature,
        split_value,
        path_lengths / (_expected_path_length(len(points)) or 1),
    ]


def _mean_path_lengths(
    points: np.ndarray,
    split_feature: np.ndarray,
    split_value: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    first_leaf = path_lengths.shape[1]
    values = points.ravel()
    row_starts = np.arange(len(points)) * points.shape[1]
    total = np.zeros(len(points))
    for features, thresholds, leaf_path_lengths in zip(
        split_feature, split_value, path_lengths, strict=True
    ):
        node = np.ones(len(points), np.intp)
        for _ in range(first_leaf.bit_length() - 1):
            node = 2 * node + (values[row_starts + features[node]] > thresholds[node])
        total += leaf_path_lengths[node - first_leaf]
    return total / len(path_lengths)


def grow_trees(
    training_data: Checkpoint,
    key_columns: Sequence[str],
    features: Sequence[str],
    seed: int,
    tree_count: int = 100,
    sample_size: int = 256,
) -> DataFrame:
    """Fit each tree on its own ``sample_size`` random rows (all if fewer); return a row per tree.

    A single scan samples a pool of about twice the rows needed across all trees. Each tree then
    gets about ``2 * sample_size`` candidates from the pool and keeps those with the lowest hashes.
    """

    def hash_to_uniform(*salt: Column) -> Column:
        return (
            shiftrightunsigned(xxhash64(lit(seed), *salt, *key_columns), 11) / 2.0**53
        )

    def fit_tree(tree_candidates: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(tree_candidates["tree"].iloc[0])
        sample = tree_candidates.nsmallest(sample_size, "draw")[
            list(features)
        ].to_numpy(float)
        return pd.DataFrame(
            [[tree_id, *_grow_tree(sample, np.random.default_rng([seed, tree_id]))]]
        )

    pool_size = min(2 * tree_count * sample_size, max(training_data.count, 1))
    pool = training_data.rows.where(
        hash_to_uniform() < pool_size / max(training_data.count, 1)
    )
    candidates = (
        pool.select(
            *key_columns, *features, expr(f"explode(sequence(1, {tree_count})) AS tree")
        )
        .select("tree", *features, hash_to_uniform(col("tree")).alias("draw"))
        .where(col("draw") < 2 * sample_size / pool_size)
    )
    partition_count = min(
        tree_count, training_data.rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        candidates.repartition(partition_count, "tree")
        .groupBy("tree")
        .applyInPandas(fit_tree, TREE_DDL)
    )


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, stored as arrays with one row per tree."""

    split_feature: np.ndarray
    split_value: np.ndarray
    path: np.ndarray

    @classmethod
    def of(cls, trees: DataFrame) -> Self | None:
        """Build a forest from the output of ``grow_trees``, or return None if it is empty."""
        _, *columns = list(zip(*sorted(trees.collect()), strict=True)) or [None]
        return cls(*map(np.array, columns)) if columns else None

    def score(self, features: Sequence[str]) -> Column:
        """Return an anomaly score in (0, 1]; higher is more anomalous. Features must be non-null."""
        trees = (self.split_feature, self.split_value, self.path)
        if len(features) == 1:
            # With one feature the forest is a step function, so binary search replaces traversal.
            thresholds = np.unique(self.split_value)
            step_values = _mean_path_lengths(thresholds[:, None], *trees)

            def mean_path_length(*columns: pd.Series) -> pd.Series:
                return pd.Series(
                    step_values[np.searchsorted(thresholds, columns[0].to_numpy())]
                )

        else:

            def mean_path_length(*columns: pd.Series) -> pd.Series:
                return pd.Series(_mean_path_lengths(np.column_stack(columns), *trees))

        return F.pow(0.5, pandas_udf(mean_path_length, "double")(*features))
