"""Compare each company with its sector peers in the latest period.

Comparisons use sector-level aggregates and ranks, which avoids a pairwise self-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, expr, floor, when

from tallyhouse.functions.ratios import clip, ratio
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.ranking import top_rows_per_group, with_global_ranks
from tallyhouse.plans.analysis.views import get_latest_profiles
from tallyhouse.plans.reports.lookup import for_symbol
from tallyhouse.sources.warehouse import Warehouse

COMPARISON_METRICS = [
    "net_profit_margin_pct",
    "debt_to_equity",
    "stock_pe",
    "roce_pct",
    "market_cap",
]
LOWER_IS_BETTER = ["debt_to_equity", "stock_pe"]
RADAR_AXES = ["net_profit_margin_pct", "roce_pct", "market_cap"]
PEER_GROUP_KEY = ["sector_name", "metric"]


def peer_comparison(
    spark: SparkSession,
    warehouse_dir: str,
    symbol: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Return the value, sector average, rank and percentile for each company and metric.

    Rank 1 is best, and ties get their average rank rounded down. ``pct_below`` is the percentage
    of all peers with a smaller value. If ``symbol`` is given, only that company's sector is
    ranked, and an unknown symbol raises ``SymbolNotFound``.
    """
    profiles = get_latest_profiles(Warehouse(spark, warehouse_dir), period)
    if symbol is None:
        return _compare_to_peers(profiles)
    company_df = for_symbol(profiles, symbol)
    comparison_df = _compare_to_peers(
        profiles.join(company_df, "sector_name", "left_semi")
    )
    return comparison_df.join(company_df, "company_id", "left_semi")


def peer_radar(
    spark: SparkSession, warehouse_dir: str, period: str | None = None
) -> DataFrame:
    """Return company metrics and sector averages, min-max scaled within each sector.

    If all peers have the same value, the range is zero and both scale to 0.5.
    """
    profiles = get_latest_profiles(Warehouse(spark, warehouse_dir), period)
    unpivoted = checkpoint(_unpivot_metrics(profiles, RADAR_AXES))
    value = col("metric_value")
    low = col("low")
    high = col("high")
    sector_stats = unpivoted.rows.groupBy(*PEER_GROUP_KEY).agg(
        F.min(value).alias("low"), F.max(value).alias("high"), avg(value).alias("mean")
    )

    def min_max_scale(column: Column) -> Column:
        return clip(ratio(column - low, high - low, on_zero=0.5), 0.0, 1.0)

    return (
        Lookup.of(sector_stats)
        .joined_to(unpivoted.rows, PEER_GROUP_KEY)
        .select(
            "company_id",
            "metric",
            "sector_name",
            min_max_scale(value).alias("company_scaled"),
            min_max_scale(col("mean")).alias("sector_avg_scaled"),
        )
    )


def sector_leaders(
    spark: SparkSession, warehouse_dir: str, count: int = 10, period: str | None = None
) -> DataFrame:
    """Return each sector's top companies by market cap, with their ROCE and net profit margin."""
    profiles = get_latest_profiles(Warehouse(spark, warehouse_dir), period)
    order = [desc_nulls_last("market_cap"), "symbol"]
    metrics = ["market_cap", "roce_pct", "net_profit_margin_pct"]
    return top_rows_per_group(profiles, ["sector_name"], order, count).select(
        "sector_name", "list_position", "symbol", "company_name", *metrics
    )


def _unpivot_metrics(profiles: DataFrame, metrics: Sequence[str]) -> DataFrame:
    values = [col(name).cast("double").alias(name) for name in metrics]
    return profiles.unpivot(
        ["company_id", "sector_name"], values, "metric", "metric_value"
    )


def _compare_to_peers(profiles: DataFrame) -> DataFrame:
    value = col("metric_value")
    unpivoted = checkpoint(
        _unpivot_metrics(profiles, COMPARISON_METRICS).withColumn(
            "known", value.isNotNull()
        )
    )
    sector_stats = unpivoted.rows.groupBy(*PEER_GROUP_KEY).agg(
        F.count("*").alias("peer_count"), avg(value).alias("sector_avg")
    )
    ranked_df = with_global_ranks(
        unpivoted, ["metric_value"], [*PEER_GROUP_KEY, "known"]
    )
    asc_rank = expr("(rows_before + 1 + rows_through) / 2")
    desc_rank = col("group_rows") + 1 - asc_rank
    rank = when(col("metric").isin(LOWER_IS_BETTER), asc_rank).otherwise(desc_rank)
    return (
        Lookup.of(sector_stats)
        .joined_to(ranked_df, PEER_GROUP_KEY)
        .select(
            "company_id",
            "metric",
            "sector_name",
            "metric_value",
            "peer_count",
            "sector_avg",
            when(col("known"), floor(rank)).alias("peer_rank"),
            expr("100 * rows_before / peer_count AS pct_below"),
        )
    )
