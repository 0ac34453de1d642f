"""An alternative, sector-agnostic health score, labelled by market-wide quartile."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lag

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.functions.ratios import (
    clip,
    debt_to_equity,
    equity,
    growth,
    ratio,
    min_max_scale,
)
from tallyhouse.operators.frames import dataframe_from_rows, named
from tallyhouse.operators.quantiles import Distribution, estimated_quantiles
from tallyhouse.operators.ranking import top_rows
from tallyhouse.plans.scoring.score_table import (
    HEALTH_LABELS,
    health_label,
    refresh_scores,
)
from tallyhouse.schemas import BALANCE_SHEET, CASH_FLOW, FACT_KEY, PROFIT_LOSS
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WINSOR_QUANTILES = [0.01, 0.99]
QUARTILES_DESCENDING = [0.75, 0.5, 0.25]
OVERALL_SCORE_SQL = """
    0.40 * ((net_margin + return_on_assets) / 2)
    + 0.25 * revenue_growth
    + 0.15 * ((low_debt + equity_ratio) / 2)
    + 0.20 * cash_conversion
"""


@dataclass(frozen=True)
class QuartileScoringResult:
    scores: DataFrame
    rows_per_label: dict[str, int]


def compute_winsorised_features(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute six ratios per company and period, winsorised and min-max scaled to 0-1.

    Values are clipped at the 1st and 99th percentiles, as a single outlier would otherwise
    compress all other rows to one end of the scale. Debt is inverted so that higher is better for
    every feature. Nulls are preserved.
    """
    return _compute_scaled_features(Warehouse(spark, warehouse_dir)).drop("symbol")


def compute_quartile_scores(warehouse: Warehouse) -> DataFrame:
    """Compute ``overall_score`` and its quartile label (null and WEAK if any feature is null)."""
    distribution = Distribution(_compute_overall_scores(warehouse), ["overall_score"])
    quartiles = distribution.quantiles(QUARTILES_DESCENDING)["overall_score"]
    return distribution.rows.withColumn(
        "health_label", health_label(col("overall_score"), quartiles)
    )


def to_probability_scores(scores_df: DataFrame) -> DataFrame:
    """Prepare ``compute_quartile_scores`` output for the score table, dropping null scores."""
    non_null_df = scores_df.filter("overall_score IS NOT NULL")
    return non_null_df.withColumnRenamed("overall_score", "probability_score")


def run_quartile_scoring(
    spark: SparkSession,
    warehouse_dir: str,
    save: bool = False,
    run_time: datetime | None = None,
) -> QuartileScoringResult:
    """Score the whole market and count rows per label. If ``save`` is set, upsert the scores."""
    warehouse = Warehouse(spark, warehouse_dir)
    scores_df = compute_quartile_scores(warehouse)
    rows_per_label = dict(scores_df.groupBy("health_label").count().collect())
    log.info("Rows per label: %s", rows_per_label)
    if save:
        refresh_scores(warehouse, to_probability_scores(scores_df), run_time)
    return QuartileScoringResult(scores_df, rows_per_label)


def preview_quartile_scoring(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the scores and labels from ``run_quartile_scoring`` without saving them."""
    return run_quartile_scoring(spark, warehouse_dir).scores


def get_top_quartile_scores(
    spark: SparkSession, warehouse_dir: str, limit: int = 15
) -> DataFrame:
    """Return the top ``limit`` company periods by market-wide score."""
    warehouse = Warehouse(spark, warehouse_dir)
    order_by = [desc_nulls_last("overall_score"), *FACT_KEY]
    top_df = top_rows(compute_quartile_scores(warehouse), order_by, limit)
    return top_df.join(warehouse.companies("company_name"), "company_id").select(
        "list_position", *FACT_KEY, "company_name", "overall_score", "health_label"
    )


def estimate_quartile_bands(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each label's approximate quantile threshold and the exact row count in its band."""
    scores_df = _compute_overall_scores(Warehouse(spark, warehouse_dir)).filter(
        "overall_score IS NOT NULL"
    )
    (thresholds,) = scores_df.agg(
        estimated_quantiles("overall_score", QUARTILES_DESCENDING)
    ).first()
    bands = []
    if thresholds:
        label = health_label(col("overall_score"), thresholds)
        counts = dict(scores_df.groupBy(label).count().collect())
        bands = [
            (name, threshold, counts.get(name, 0), sum(counts.values()))
            for name, threshold in zip(HEALTH_LABELS, [*thresholds, None], strict=True)
        ]
    ddl = "health_label string, cut_off double, row_count bigint, total_count bigint"
    return dataframe_from_rows(spark, bands, ddl)


def _compute_overall_scores(warehouse: Warehouse) -> DataFrame:
    score_expr = f"{OVERALL_SCORE_SQL} AS overall_score"
    return _compute_scaled_features(warehouse).selectExpr(
        *FACT_KEY, "symbol", score_expr
    )


def _compute_scaled_features(warehouse: Warehouse) -> DataFrame:
    facts_df = warehouse.facts(
        {
            PROFIT_LOSS: ["revenue", "net_profit"],
            BALANCE_SHEET: ["equity_capital", "reserves", "borrowings", "total_assets"],
            CASH_FLOW: ["operating_cash_flow"],
        },
        narrow=True,
    ).join(warehouse.companies("symbol"), "company_id")
    previous_revenue = lag("revenue").over(
        Window.partitionBy("company_id").orderBy("year_id")
    )
    ratios = {
        "net_margin": ratio("net_profit", "revenue", on_zero=0.0),
        "return_on_assets": ratio("net_profit", "total_assets", on_zero=0.0),
        "revenue_growth": coalesce_zero(growth("revenue", previous_revenue)),
        "debt": debt_to_equity(on_zero=0.0),
        "equity_ratio": ratio(equity(), "total_assets", on_zero=0.0),
        "cash_conversion": ratio("operating_cash_flow", "net_profit", on_zero=0.0),
    }

    distribution = Distribution(
        facts_df.select(*FACT_KEY, "symbol", *named(ratios)), list(ratios)
    )
    scaled_features = {
        name: min_max_scale(clip(col(name), low, high), low, high)
        for name, (low, high) in distribution.quantiles(WINSOR_QUANTILES).items()
    }
    scaled_features["debt"] = 1 - scaled_features["debt"]
    return distribution.rows.withColumns(scaled_features).withColumnRenamed(
        "debt", "low_debt"
    )
