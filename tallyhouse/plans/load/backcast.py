"""Estimate missing historical statements to provide a trend for newly covered companies."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, struct, when

from tallyhouse.functions.ratios import clip, ratio
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import named
from tallyhouse.plans.load.dimensions import stage_periods
from tallyhouse.plans.load.facts import stage_fact
from tallyhouse.plans.load.staging import commit_loads
from tallyhouse.plans.scoring.score_table import stage_scores
from tallyhouse.schemas import AMOUNT_TYPE, FACT_KEY, PERIOD_KEY, PROFIT_LOSS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

METRIC_COLUMNS = ["revenue", "net_profit"]
YEAR_END_PERIOD_SQL = "'Mar ' || fiscal_year"


@dataclass(frozen=True)
class BackcastResult:
    """The gap-filled ``series`` for each company, and counts of inserted statements and scores."""

    series: DataFrame
    statements_inserted: int
    scores_inserted: int


def build_backcast_series(
    warehouse: Warehouse, base_year: int, first_year: int, growth_rate: float
) -> DataFrame:
    """Build an annual series per company from ``first_year`` through ``base_year``.

    Only companies with a valid March statement in the base year are included. Existing years keep
    their values; missing years use the base-year values discounted at ``growth_rate``. The initial
    score and label are derived from the base-year margin.
    """
    year_ends_df = warehouse.periods("period_name").filter(
        f"period_name = {YEAR_END_PERIOD_SQL}"
    )
    existing_df = (
        warehouse.table(PROFIT_LOSS)
        .join(
            year_ends_df.filter(col("fiscal_year").between(first_year, base_year)),
            "year_id",
        )
        .select("company_id", "fiscal_year", struct(*METRIC_COLUMNS).alias("stored"))
    )
    base_year_df = existing_df.filter(col("fiscal_year") == base_year).filter(
        "stored.revenue > 0 AND stored.net_profit IS NOT NULL"
    )
    years = explode(sequence(lit(first_year), lit(base_year))).alias("fiscal_year")
    company_years_df = base_year_df.select(
        "company_id", col("stored").alias("base"), years
    )

    year_col = col("fiscal_year")
    is_backcast = col("stored").isNull()
    growth_factor = F.pow(1 + growth_rate, base_year - year_col)
    estimate_cols = {
        name: when(is_backcast, ratio(f"base.{name}", growth_factor))
        for name in METRIC_COLUMNS
    }
    output_cols = {
        name: estimate_cols[name].otherwise(col(f"stored.{name}"))
        for name in METRIC_COLUMNS
    }
    margin = ratio("base.net_profit", "base.revenue")
    output_cols |= {
        "is_backcast": is_backcast,
        "starter_score": 0.7 + margin + 0.05 * (year_col - first_year),
        "starter_label": expr(
            "IF(base.net_profit > 0.2 * base.revenue, 'EXCELLENT', 'GOOD')"
        ),
    }
    join_keys = ["company_id", "fiscal_year"]
    return company_years_df.join(existing_df, join_keys, "left").select(
        *join_keys, *named(output_cols)
    )


def run_backcast(
    spark: SparkSession,
    warehouse_dir: str,
    run_time: datetime | None = None,
    base_year: int = 2024,
    first_year: int = 2022,
    growth_rate: float = 0.1,
) -> BackcastResult:
    """Insert estimated statements and initial scores for missing rows in one atomic commit.

    Existing rows are never overwritten, so the job is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    series_df = checkpoint(
        build_backcast_series(warehouse, base_year, first_year, growth_rate)
    ).rows
    labelled_df = series_df.withColumns(
        {"period_name": expr(YEAR_END_PERIOD_SQL), "copies": lit(1)}
    )
    unmatched_df = labelled_df.join(
        warehouse.periods("period_name"), PERIOD_KEY, "left_anti"
    )
    if not unmatched_df.isEmpty():
        new_periods_df = unmatched_df.select(*PERIOD_KEY, "copies")
        commit_loads(
            warehouse, [stage_periods(warehouse, new_periods_df, read=new_periods_df)]
        )

    keyed_df = labelled_df.join(warehouse.periods("period_name"), PERIOD_KEY)
    estimates_df = keyed_df.filter("is_backcast").select(
        *FACT_KEY,
        "copies",
        *(col(name).try_cast(AMOUNT_TYPE).alias(name) for name in METRIC_COLUMNS),
    )
    initial_scores_df = keyed_df.select(
        *FACT_KEY,
        clip(col("starter_score"), 0.0, 1.0).alias("probability_score"),
        col("starter_label").alias("health_label"),
    )
    staged_statements, (staged_labels, staged_scores) = run_concurrently(
        spark,
        [
            lambda: stage_fact(
                warehouse, PROFIT_LOSS, estimates_df, update=[], read=estimates_df
            ),
            lambda: stage_scores(
                warehouse, initial_scores_df, run_time, overwrite=False
            ),
        ],
    )
    warehouse.commit(staged_statements.version, staged_labels, staged_scores)
    return BackcastResult(
        series_df,
        staged_statements.report.rows_inserted,
        staged_scores.observed["inserted"],
    )


def preview_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_backcast`` on a scratch copy of the warehouse and return the unrounded series."""
    return run_backcast(spark, Warehouse(spark, data_dir).scratch_copy().folder).series
