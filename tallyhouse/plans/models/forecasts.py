"""Yearly revenue trends and damped trend forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, element_at, first

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.damped_trend import fit_damped_trend
from tallyhouse.operators.frames import collect_ordered_list
from tallyhouse.schemas import PROFIT_LOSS
from tallyhouse.sources.warehouse import Warehouse

FORECAST_HORIZON = 3
MIN_OBSERVATIONS = 4


def compute_market_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Sum revenue and net profit across all companies per fiscal year."""
    return (
        _get_dated_earnings(Warehouse(spark, warehouse_dir))
        .groupBy("fiscal_year")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(f"total_{name}")
                for name in ["revenue", "net_profit"]
            )
        )
    )


def forecast_market_revenue(
    spark: SparkSession, warehouse_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Return the market's fitted trend, revenue forecasts and implied growth.

    The result is empty if there are fewer than four years of data.
    """
    return _fit_forecasts(compute_market_trend(spark, warehouse_dir), [], horizon)


def company_revenue_forecasts(
    spark: SparkSession, warehouse_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Fit a trend and forecast revenue for each company with at least four years of revenue."""
    yearly_df = _aggregate_yearly_revenue(
        Warehouse(spark, warehouse_dir), ["company_id"]
    )
    return _fit_forecasts(yearly_df, ["company_id"], horizon)


def forecast_sector_revenue(
    spark: SparkSession, warehouse_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Fit a trend and forecast revenue per sector. Companies with no sector form one group."""
    yearly_df = _aggregate_yearly_revenue(
        Warehouse(spark, warehouse_dir), ["sector_name"]
    )
    return _fit_forecasts(yearly_df, ["sector_name"], horizon)


def backtest_forecasts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Hold out each company's latest revenue and compare it with a forecast from earlier years.

    ``beats_no_change`` is true if the forecast has a lower absolute error than the naive baseline
    of repeating the previous value. It indicates how reliable the company's forecasts are.
    """
    yearly_df = _aggregate_yearly_revenue(
        Warehouse(spark, warehouse_dir), ["company_id"]
    )
    latest_year_window = Window.partitionBy("company_id").orderBy(desc("fiscal_year"))
    holdout_cols = {
        "held_out_year": first("fiscal_year").over(latest_year_window),
        "actual_revenue": first("total_revenue").over(latest_year_window),
    }
    train_df = yearly_df.withColumns(holdout_cols).filter("fiscal_year < held_out_year")
    return _fit_forecasts(
        train_df, ["company_id", *holdout_cols], horizon=1
    ).selectExpr(
        "company_id",
        *holdout_cols,
        "last_revenue AS previous_revenue",
        "forecast_1 AS forecast",
        "abs(forecast_1 - actual_revenue) < abs(last_revenue - actual_revenue) AS beats_no_change",
    )


def _get_dated_earnings(warehouse: Warehouse) -> DataFrame:
    earnings_df = warehouse.table(PROFIT_LOSS).join(
        warehouse.dated_periods(), "year_id"
    )
    return earnings_df.join(warehouse.companies("sector_name"), "company_id")


def _aggregate_yearly_revenue(
    warehouse: Warehouse, group_cols: Sequence[str]
) -> DataFrame:
    revenue_df = _get_dated_earnings(warehouse).filter("revenue IS NOT NULL")
    return revenue_df.groupBy(*group_cols, "fiscal_year").agg(
        F.sum("revenue").alias("total_revenue")
    )


def _fit_forecasts(
    yearly_df: DataFrame, group_cols: Sequence[str], horizon: int
) -> DataFrame:
    """Fit a damped trend to each group's ``total_revenue``, ordered by fiscal year.

    Missing years are not imputed; the observations are treated as consecutive.
    """
    series_df = yearly_df.groupBy(*group_cols).agg(
        count("*").cast("int").alias("point_count"),
        F.max("fiscal_year").alias("last_year"),
        collect_ordered_list("total_revenue", "fiscal_year").alias("points"),
    )
    fitted_df = series_df.filter(col("point_count") >= MIN_OBSERVATIONS).withColumns(
        {
            "last_revenue": element_at("points", -1),
            "fit": fit_damped_trend(col("points").cast("array<double>"), horizon),
        }
    )
    revenue_change = col(f"fit.forecast_{horizon}") - col("last_revenue")
    growth_pct = ratio(100 * revenue_change, "last_revenue").alias("growth_pct")
    return fitted_df.select(
        *group_cols, "point_count", "last_year", "last_revenue", "fit.*", growth_pct
    )
