"""Deterministic k-means on MLlib that avoids empty clusters."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, count, expr

from tallyhouse.operators.checkpoints import Checkpoint, checkpoint
from tallyhouse.operators.sizing import MAX_TASKS
from tallyhouse.session import run_concurrently

type Point = Sequence[float]

# (initSteps, tol) for each attempt. A few extreme outliers can dominate initialisation so that
# MLlib returns too few centres, or dwarf the other rows so that it stops too early. Such a fit is
# retried with the next, more expensive pair, and refined iteratively if the last one also fails.
ATTEMPTS = ((2, 5e-3), (8, 1e-4), (32, 0.0))
MAX_ITERATIONS = 300
ROWS_PER_TASK = 50_000
# A fit has converged if moving its centres to their means would cut WCSS by at most this fraction.
CONVERGENCE_TOLERANCE = 5e-5


@dataclass(frozen=True)
class Clustering:
    """A k-means result: centres, cluster means and within-cluster sum of squares (WCSS)."""

    centres: list[Point]
    means: list[Point]
    wcss: float
    settled: bool = True


def squared_distances(features: Sequence[str], points: Sequence[Point]) -> Column:
    """Return an array of the row's squared Euclidean distance to each point."""

    def distance_sql(point: Point) -> str:
        diffs = (
            f"({name} - ({value!r}D))"
            for name, value in zip(features, point, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(distance_sql, points))})").cast("array<double>")


def nearest_centre(features: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return the zero-based index of the centre nearest to the row."""
    distances = squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_clusterings(
    source: Checkpoint,
    key: str,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    seed: int,
) -> list[Clustering]:
    """Fit one clustering per requested cluster count, concurrently.

    With no more distinct points than clusters, each point is its own cluster. Partitioning and
    sort order depend only on ``key`` and the row count, because MLlib's initialisation is
    sensitive to the data layout.
    """
    if not source.count:
        return [Clustering([], [], 0.0) for _ in cluster_counts]
    spark = source.rows.sparkSession
    num_partitions = min(MAX_TASKS, math.ceil(source.count / ROWS_PER_TASK))
    partitioned_df = source.rows.repartition(num_partitions, key).sortWithinPartitions(
        key
    )
    points = checkpoint(partitioned_df.select(*features)).rows
    distinct_points = sorted(map(list, points.distinct().take(max(cluster_counts) + 1)))

    def fit(k: int) -> Clustering:
        if len(distinct_points) <= k:
            return Clustering(distinct_points, distinct_points, 0.0)
        if k == 1:
            return _evaluate_centres(
                points, features, [list(points.agg(*map(avg, features)).first())]
            )
        return _fit_with_mllib(points, features, k, seed)

    return run_concurrently(spark, [partial(fit, k) for k in cluster_counts])


def _fit_with_mllib(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> Clustering:
    vectors = points.select(array_to_vector(array(*features)).alias("features"))
    for init_steps, tolerance in ATTEMPTS:
        kmeans = KMeans(
            k=k, seed=seed, initSteps=init_steps, maxIter=MAX_ITERATIONS, tol=tolerance
        )
        centres = sorted(
            centre.tolist() for centre in kmeans.fit(vectors).clusterCenters()
        )
        clustering = _evaluate_centres(points, features, centres)
        if len(clustering.centres) == k and clustering.settled:
            break
    return _refine_clustering(points, features, clustering, k)


def _refine_clustering(
    points: DataFrame, features: Sequence[str], clustering: Clustering, k: int
) -> Clustering:
    """Run Lloyd iterations to convergence, seeding each missing centre at the farthest point."""
    for _ in range(k + MAX_ITERATIONS):
        if len(clustering.centres) == k and clustering.settled:
            return clustering
        centres = clustering.means
        if len(centres) < k:
            distance = array_min(squared_distances(features, centres))
            centres = [
                *centres,
                list(points.orderBy(distance.desc(), *features).first()),
            ]
        clustering = _evaluate_centres(points, features, sorted(centres))
    raise RuntimeError(f"{k} clusters did not settle")


def _evaluate_centres(
    points: DataFrame, features: Sequence[str], centres: list[Point]
) -> Clustering:
    """Assign each row to its nearest centre and score the result, dropping empty clusters."""
    stats_df = points.groupBy(nearest_centre(features, centres).alias("number")).agg(
        count("*").alias("size"),
        array(*map(avg, features)).alias("mean"),
        F.sum(array_min(squared_distances(features, centres))).alias("cost"),
    )
    stats = sorted(stats_df.collect())
    wcss = math.fsum(row.cost for row in stats)
    wcss_reduction = sum(
        row.size * math.dist(row.mean, centres[row.number]) ** 2 for row in stats
    )
    used_centres = [centres[row.number] for row in stats]
    return Clustering(
        used_centres,
        [row.mean for row in stats],
        wcss,
        wcss_reduction <= CONVERGENCE_TOLERANCE * wcss,
    )
