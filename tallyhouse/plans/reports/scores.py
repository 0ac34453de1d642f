"""Dashboard reports on the health scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.ranking import top_rows
from tallyhouse.plans.analysis.views import filter_latest_year
from tallyhouse.plans.reports.lookup import for_symbol, where_given
from tallyhouse.plans.scoring.health import current_assessment
from tallyhouse.plans.scoring.score_table import build_label_dimension
from tallyhouse.schemas import PERIOD_KEY, SCORES
from tallyhouse.sources.warehouse import Warehouse

# Exclusive upper bound on the number of companies the audit broadcasts, regardless of table size.
AUDIT_COMPANY_LIMIT = 1000


def get_latest_year_top_scores(
    spark: SparkSession, warehouse_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` scores of the latest scored fiscal year."""
    warehouse = Warehouse(spark, warehouse_dir)
    latest_scores = filter_latest_year(current_assessment(warehouse).scores)
    top_scores = top_rows(
        latest_scores, [desc("probability_score"), "symbol", "year_id"], count
    )
    columns = ["fiscal_year", "year_id", "probability_score", "health_label"]
    return _with_company_name(top_scores, warehouse, columns)


def get_top_average_scores(
    spark: SparkSession, warehouse_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` companies by mean score across all periods."""
    warehouse = Warehouse(spark, warehouse_dir)
    # Scale to integers before dividing so that equal means yield identical doubles and tie exactly.
    mean_score = ratio(F.sum("probability_score") * 10_000, F.count("*") * 10_000)
    averages = (
        current_assessment(warehouse)
        .scores.groupBy("company_id", "symbol")
        .agg(mean_score.alias("average_score"), F.count("*").alias("score_count"))
    )
    top_averages = top_rows(averages, [desc("average_score"), "symbol"], count)
    return _with_company_name(top_averages, warehouse, ["average_score", "score_count"])


def compute_health_distribution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count scores by health label for the latest scored fiscal year."""
    warehouse = Warehouse(spark, warehouse_dir)
    return (
        filter_latest_year(current_assessment(warehouse).scores)
        .groupBy("health_label", "fiscal_year")
        .agg(F.count("*").alias("score_count"))
        .join(build_label_dimension(warehouse), "health_label")
        .select("health_label", "health_id", "fiscal_year", "score_count")
    )


def get_score_history(
    spark: SparkSession,
    warehouse_dir: str,
    symbol: str | None = None,
    health_label: str | None = None,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Return each company's score series, numbered in period display order.

    Positions are assigned before the label and year filters are applied. Raises
    ``SymbolNotFound`` if ``symbol`` has no scores.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    periods = warehouse.periods("period_name", "sort_order").drop("fiscal_year")
    scores = for_symbol(current_assessment(warehouse).scores, symbol).join(
        periods, "year_id"
    )
    company_window = Window.partitionBy("company_id").orderBy(
        asc_nulls_last("sort_order"), "year_id"
    )
    position = row_number().over(company_window).alias("series_position")
    series = scores.select(
        "symbol", "year_id", position, *PERIOD_KEY, "health_label", "probability_score"
    )
    return where_given(series, health_label=health_label, fiscal_year=fiscal_year)


def audit_latest_scores(
    spark: SparkSession, warehouse_dir: str, count: int = 10
) -> DataFrame:
    """Return the stored scores with the latest timestamps, to verify a scoring run was persisted.

    All scores in a run share a timestamp and ties are broken by symbol, so an initial top N is
    computed from a broadcast of the symbols that sort first. Once it has ``count`` rows, other
    symbols can only qualify with a newer timestamp, so only those scores are shuffled for the
    company join.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    scores = warehouse.table(SCORES)
    companies = warehouse.companies("symbol")
    timestamp = col("prediction_date")
    sort_keys = [timestamp.desc(), "symbol", "year_id"]

    (upper_bound,) = (
        companies.orderBy("symbol")
        .limit(AUDIT_COMPANY_LIMIT)
        .agg(F.max("symbol"))
        .first()
    )
    # Null symbols sort first, so they fall below any non-null upper bound.
    is_below_bound = coalesce(col("symbol") < upper_bound, lit(upper_bound is not None))
    initial_scores = scores.join(
        broadcast(companies.filter(is_below_bound)), "company_id"
    )
    cutoff_expr = when(F.count(timestamp) == count, F.min(timestamp).cast("string"))
    initial_top_n = checkpoint(
        initial_scores.orderBy(*sort_keys).limit(count), last_stamp=cutoff_expr
    )

    candidates = initial_top_n.rows
    eligible_scores = scores
    if cutoff := initial_top_n.observed["last_stamp"]:
        eligible_scores = scores.filter(timestamp > lit(cutoff).cast("timestamp_ntz"))
    if not eligible_scores.isEmpty():
        candidates = candidates.unionByName(
            eligible_scores.join(companies.filter(~is_below_bound), "company_id")
        )
    return top_rows(candidates, sort_keys, count).select(
        "list_position", "symbol", "year_id", "probability_score", "prediction_date"
    )


def _with_company_name(
    ranked_df: DataFrame, warehouse: Warehouse, columns: list[str]
) -> DataFrame:
    joined = ranked_df.join(warehouse.companies("company_name"), "company_id")
    return joined.select("list_position", "symbol", "company_name", *columns)
