"""Reports with one row per sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.ratios import margin_pct, ratio
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.plans.clean.companies import read_companies
from tallyhouse.schemas import AMOUNT_SUM_TYPE, PROFIT_LOSS
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.warehouse import Warehouse


def sector_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute mean revenue, total profit, mean margin and company count per sector.

    Sectors are ranked by descending total profit across all periods. Rows with an unknown company
    or a null sector form one group. Pre-aggregating by company reduces the join input and makes
    the company count distinct.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    company_totals = (
        warehouse.table(PROFIT_LOSS)
        .withColumn("margin", margin_pct())
        .groupBy("company_id")
        .agg(
            *(F.sum(name).alias(name) for name in ["revenue", "net_profit", "margin"]),
            *(count(name).alias(f"{name}_count") for name in ["revenue", "margin"]),
        )
    )
    sector_metrics = (
        company_totals.join(warehouse.companies("sector_name"), "company_id", "left")
        .groupBy("sector_name")
        .agg(
            ratio(F.sum("revenue"), F.sum("revenue_count")).alias("avg_revenue"),
            F.sum("net_profit").cast(AMOUNT_SUM_TYPE).alias("total_profit"),
            ratio(F.sum("margin"), F.sum("margin_count")).alias("avg_margin_pct"),
            count("*").alias("company_count"),
        )
    )
    profit = col("total_profit")
    name = col("sector_name")
    sort_keys = [profit.isNull(), -profit, name.isNull(), name]
    ranked_df = with_row_numbers(sector_metrics, sort_keys, "list_position")
    return ranked_df.withColumn("list_position", col("list_position").cast("int"))


def count_companies_by_sector(
    spark: SparkSession, warehouse_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Count stored companies per sector and in total, including sectors found only in the delivery.

    ``delivery_dir`` defaults to ``warehouse_dir``.
    """
    companies = Warehouse(spark, warehouse_dir).companies("sector_name")
    incoming_sectors = read_companies(
        Delivery(spark, delivery_dir or warehouse_dir)
    ).select("sector_name")
    return (
        companies.unionByName(incoming_sectors, allowMissingColumns=True)
        .filter("sector_name IS NOT NULL")
        .groupBy("sector_name")
        .agg(count("company_id").alias("company_count"))
        .withColumn("total_companies", companies.agg(count("*")).scalar())
    )
