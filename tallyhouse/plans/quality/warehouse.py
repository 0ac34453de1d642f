"""Post-load data quality checks on the warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import FACT_KEY, FACTS, STAR_TABLES, Table
from tallyhouse.sources.warehouse import Warehouse


def count_table_rows(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    return union_all(
        warehouse.table(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )


def count_warehouse_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return row counts for the company and period dimensions and the four fact tables."""
    return count_table_rows(Warehouse(spark, warehouse_dir), STAR_TABLES)


def find_orphan_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find fact rows that reports miss because their company or period has no dimension row."""
    warehouse = Warehouse(spark, warehouse_dir)
    facts = union_all(
        warehouse.table(fact).select(
            lit(fact.name).alias("table_name"), "id", *FACT_KEY
        )
        for fact in FACTS
    )
    periods = warehouse.periods().select("year_id", lit(False).alias("lacks_period"))
    companies = warehouse.companies().withColumn("lacks_company", lit(False))
    return (
        facts.join(periods, "year_id", "left")
        .join(companies, "company_id", "left")
        .select(*facts.columns, "lacks_company", "lacks_period")
        .fillna(True)
        .filter("lacks_company OR lacks_period")
    )
