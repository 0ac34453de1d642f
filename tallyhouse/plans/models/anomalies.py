"""Detect anomalous company periods with an isolation forest."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, expr, lit, struct, when

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.functions.ratios import margin_pct
from tallyhouse.operators.checkpoints import Checkpoint, checkpoint
from tallyhouse.operators.frames import dataframe_from_rows, collect_ordered_list
from tallyhouse.operators.isolation_forest import IsolationForest, grow_trees
from tallyhouse.operators.quantiles import Distribution
from tallyhouse.operators.ranking import top_rows_per_group
from tallyhouse.operators.scaling import standardise
from tallyhouse.plans.analysis.views import build_company_period_view
from tallyhouse.schemas import FACT_KEY, PROFIT_LOSS, Table
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.store import TableStore, TableVersion
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEED = 42
CONTAMINATION = 0.05
RATIO_FEATURES = ["margin_pct", "debt_to_equity", "stock_pe", "roce_pct"]
MARGIN_ANOMALIES = Table(
    "fact_margin_anomalies",
    FACT_KEY,
    dict.fromkeys(FACT_KEY, "bigint")
    | {"margin_pct": "double", "anomaly_score": "double", "is_anomaly": "boolean"},
)
RATIO_ANOMALY_EXPORT = "ratio_anomalies"


@dataclass(frozen=True)
class AnomalyDetectionResult:
    """Rows with ``anomaly_score`` and ``is_anomaly``; ``cut_off`` is the highest unflagged score."""

    rows: DataFrame
    row_count: int
    cut_off: float | None


@dataclass(frozen=True)
class AnomalyRunResult:
    rows: DataFrame
    row_count: int
    anomaly_count: int
    written_to: str


def flag_anomalies(
    dataset: Checkpoint, features: Sequence[str], trees_df: DataFrame
) -> AnomalyDetectionResult:
    """Score all rows and flag the top ``CONTAMINATION`` fraction, excluding ties at the threshold."""
    forest = IsolationForest.of(trees_df)
    score = forest.score(features) if forest else lit(None).cast("double")
    distribution = Distribution(
        dataset.rows.withColumn("anomaly_score", score), ["anomaly_score"]
    )
    threshold_key = (
        "anomaly_score",
        dataset.count - math.floor(CONTAMINATION * dataset.count) - 1,
    )
    threshold = (
        distribution.order_statistics([threshold_key])[threshold_key]
        if dataset.count
        else None
    )
    scored_df = distribution.rows.withColumn(
        "is_anomaly", col("anomaly_score") > threshold
    )
    return AnomalyDetectionResult(scored_df, dataset.count, threshold)


def with_margin(statements_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Select the keys and ``margin_pct`` (0 if undefined), the margin model's only feature."""
    return statements_df.select(
        *key_cols, coalesce_zero(margin_pct()).alias("margin_pct")
    )


def run_margin_anomalies(
    spark: SparkSession, warehouse_dir: str, seed: int = SEED
) -> AnomalyRunResult:
    """Score every stored net profit margin and write the scores and flags to the warehouse.

    Runs after each load, because an extreme margin can indicate a unit or sign error in the source.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    margins = checkpoint(with_margin(warehouse.table(PROFIT_LOSS), FACT_KEY))
    trees_df = grow_trees(margins, FACT_KEY, ["margin_pct"], seed)
    detection = flag_anomalies(margins, ["margin_pct"], trees_df)
    table_version = warehouse.write(
        MARGIN_ANOMALIES.name, detection.rows, found=count_if("is_anomaly")
    )
    return _report_anomaly_run(
        detection, table_version.observed["found"], table_version
    )


def ratio_anomalies(warehouse: Warehouse, seed: int = SEED) -> AnomalyDetectionResult:
    """Flag multivariate outliers in margin, leverage, P/E and ROCE among rows with all four."""
    ratios_df = build_company_period_view(warehouse).withColumnRenamed(
        "net_profit_margin_pct", "margin_pct"
    )
    z_score_cols = {f"z_{name}": name for name in RATIO_FEATURES}
    standardised = standardise(
        ratios_df.select(*FACT_KEY, *RATIO_FEATURES).dropna(), z_score_cols
    )
    trees_df = grow_trees(standardised, FACT_KEY, list(z_score_cols), seed)
    detection = flag_anomalies(standardised, list(z_score_cols), trees_df)
    return replace(detection, rows=detection.rows.drop(*z_score_cols))


def run_ratio_anomalies(
    spark: SparkSession, warehouse_dir: str, export_dir: str, seed: int = SEED
) -> AnomalyRunResult:
    """Export company periods with anomalous ratio combinations to CSV for analyst review."""
    warehouse = Warehouse(spark, warehouse_dir)
    detection = ratio_anomalies(warehouse, seed)
    companies_df = warehouse.companies("symbol", "company_name", "sector_name")
    export_df = companies_df.join(
        detection.rows.filter("is_anomaly").drop("is_anomaly"), "company_id"
    )
    table_version = TableStore(spark, export_dir).write(
        RATIO_ANOMALY_EXPORT, export_df, "csv"
    )
    return _report_anomaly_run(detection, table_version.rows_written, table_version)


def preview_margin_anomalies(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the table written by ``run_margin_anomalies``, using a scratch warehouse copy."""
    return run_margin_anomalies(
        spark, Warehouse(spark, warehouse_dir).scratch_copy().folder
    ).rows


def preview_ratio_anomalies(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return all rows scored by ``run_ratio_anomalies``, including unflagged rows."""
    return run_ratio_anomalies(spark, warehouse_dir, create_scratch_dir(spark)).rows


def summarize_anomalies(
    spark: SparkSession, warehouse_dir: str, top_count: int = 10
) -> DataFrame:
    """Return P/E box plot statistics and the highest margins for anomalous and normal rows."""
    labelled_df = ratio_anomalies(Warehouse(spark, warehouse_dir)).rows.withColumn(
        "row_class", expr("IF(is_anomaly, 'Anomaly', 'Normal')")
    )
    pe_by_class = {
        name: when(col("row_class") == name, col("stock_pe").cast("double"))
        for name in ["Anomaly", "Normal"]
    }
    distribution = Distribution(labelled_df.withColumns(pe_by_class), list(pe_by_class))
    quantiles = {
        "pe_min": 0,
        "pe_q1": 0.25,
        "pe_median": 0.5,
        "pe_q3": 0.75,
        "pe_max": 1,
    }
    box_plot_df = dataframe_from_rows(
        spark,
        (
            (name, distribution.value_counts[name], *values)
            for name, values in distribution.quantiles(list(quantiles.values())).items()
        ),
        "row_class string, row_count bigint, "
        + ", ".join(f"{name} double" for name in quantiles),
    )

    sort_keys = [desc("margin_pct"), *FACT_KEY]
    top_rows_df = top_rows_per_group(
        distribution.rows, ["row_class"], sort_keys, top_count
    )
    top_margins = collect_ordered_list(
        struct(*FACT_KEY, "margin_pct"), "list_position"
    ).alias("top_margins")
    return box_plot_df.join(
        top_rows_df.groupBy("row_class").agg(top_margins), "row_class"
    )


def _report_anomaly_run(
    detection: AnomalyDetectionResult, anomaly_count: int, table_version: TableVersion
) -> AnomalyRunResult:
    if detection.row_count:
        log.info("Found %d anomalies among %d rows", anomaly_count, detection.row_count)
    else:
        log.warning("There is no data to search for anomalies")
    return AnomalyRunResult(
        detection.rows, detection.row_count, anomaly_count, table_version.paths[0]
    )
