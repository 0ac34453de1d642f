"""Cluster companies by financial profile, regardless of their assigned sector.

Every report takes a ``period`` such as ``Mar 2024`` and defaults to the latest period.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, get, lit

from tallyhouse.operators.checkpoints import Checkpoint
from tallyhouse.operators.frames import dataframe_from_rows, collect_ordered_list
from tallyhouse.operators.kmeans import (
    fit_clusterings,
    nearest_centre,
    squared_distances,
)
from tallyhouse.operators.principal_axes import principal_axes
from tallyhouse.operators.ranking import top_rows_per_group
from tallyhouse.operators.scaling import standardise
from tallyhouse.plans.analysis.views import get_latest_profiles
from tallyhouse.sources.warehouse import Warehouse

SEED = 42
CLUSTER_COUNT = 4
# Maps each z-score feature in a profile to its source ratio column.
RATIO_BY_FEATURE = {
    "z_margin": "margin_pct",
    "z_debt_to_equity": "debt_to_equity",
    "z_stock_pe": "stock_pe",
    "z_roce": "roce_pct",
    "z_dividend_yield": "dividend_yield",
}
FEATURES = list(RATIO_BY_FEATURE)


def compute_standardised_profiles(
    spark: SparkSession, warehouse_dir: str, period: str | None = None
) -> DataFrame:
    """Convert each company's five ratios for the period to z-scores so they have equal weight.

    Companies missing any ratio are excluded.
    """
    return _build_profiles(spark, warehouse_dir, period).rows.select(
        "company_id", *FEATURES
    )


def cluster_companies(
    spark: SparkSession,
    warehouse_dir: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    period: str | None = None,
) -> DataFrame:
    """Return each company's k-means cluster and squared distance from the cluster mean."""
    clustered_df = _assign_clusters(
        _build_profiles(spark, warehouse_dir, period), k, seed
    )
    return clustered_df.select("company_id", "symbol", "cluster_no", "squared_distance")


def summarize_clusters(
    spark: SparkSession,
    warehouse_dir: str,
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    example_count: int = 5,
    period: str | None = None,
) -> DataFrame:
    """Return each cluster's size, unscaled mean ratios and first company names in ID order."""
    clustered_df = _assign_clusters(
        _build_profiles(spark, warehouse_dir, period), k, seed
    )
    summary_df = clustered_df.groupBy("cluster_no").agg(
        count("*").alias("company_count"),
        *(
            expr(f"avg(double({name})) AS avg_{name}")
            for name in RATIO_BY_FEATURE.values()
        ),
    )
    examples_df = top_rows_per_group(
        clustered_df, ["cluster_no"], ["company_id"], example_count
    )
    example_names = collect_ordered_list("company_name", "list_position").alias(
        "example_names"
    )
    return summary_df.join(
        examples_df.groupBy("cluster_no").agg(example_names), "cluster_no"
    )


def compute_elbow_curve(
    spark: SparkSession,
    warehouse_dir: str,
    max_k: int = 10,
    seed: int = SEED,
    period: str | None = None,
) -> DataFrame:
    """Compute the within-cluster sum of squares and centroids for each ``k`` up to ``max_k``.

    The elbow, where the curve flattens, is a good choice of ``k``. The curve ends early only if
    there are fewer distinct profiles than ``max_k``.
    """
    k_values = range(1, max_k + 1)
    profiles = _build_profiles(spark, warehouse_dir, period)
    models = fit_clusterings(profiles, "company_id", FEATURES, k_values, seed)
    curve = [
        (k, model.wcss, model.centres)
        for k, model in zip(k_values, models, strict=True)
        if len(model.centres) == k
    ]
    return dataframe_from_rows(
        spark, curve, "k int, wcss double, centres array<array<double>>"
    )


def compute_principal_components(
    spark: SparkSession, warehouse_dir: str, period: str | None = None
) -> DataFrame:
    """Project each profile onto the first two principal components for plotting.

    The result includes each component's explained variance ratio.
    """
    profiles_df = _build_profiles(spark, warehouse_dir, period).rows
    axes = dict(enumerate(principal_axes(profiles_df, FEATURES)[:2], 1))
    return profiles_df.select(
        "company_id",
        *(axis.coordinate().alias(f"pca{number}") for number, axis in axes.items()),
        *(
            lit(axis.explained_ratio).cast("double").alias(f"explained_ratio_{number}")
            for number, axis in axes.items()
        ),
    )


def _build_profiles(
    spark: SparkSession, warehouse_dir: str, period: str | None
) -> Checkpoint:
    latest_df = get_latest_profiles(Warehouse(spark, warehouse_dir), period)
    ratios_df = latest_df.withColumnRenamed(
        "net_profit_margin_pct", "margin_pct"
    ).select("company_id", "symbol", "company_name", *RATIO_BY_FEATURE.values())
    return standardise(ratios_df.dropna(), RATIO_BY_FEATURE)


def _assign_clusters(profiles: Checkpoint, k: int, seed: int) -> DataFrame:
    (model,) = fit_clusterings(profiles, "company_id", FEATURES, [k], seed)
    clustered_df = profiles.rows.withColumn(
        "cluster_no", nearest_centre(FEATURES, model.centres)
    )
    squared_distance = get(squared_distances(FEATURES, model.means), "cluster_no")
    return clustered_df.withColumn("squared_distance", squared_distance)
