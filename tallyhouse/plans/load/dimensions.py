"""Upsert the sector, company and period dimensions.

Existing rows keep their surrogate keys. New company and period ids also start above the highest
id in the fact tables, so that they never match orphaned facts whose dimension row was lost.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from tallyhouse.functions.periods import fiscal_year, period_name
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import last_per_key, upsert, with_new_ids
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.plans.clean.companies import read_companies
from tallyhouse.plans.load.staging import (
    LoadReport,
    StagedLoad,
    load_atomically,
    stage_upsert_result,
)
from tallyhouse.schemas import (
    DIM_COMPANY,
    DIM_SECTOR,
    DIM_YEAR,
    PERIOD_KEY,
    RAW_STATEMENTS,
    UNKNOWN,
    RawTable,
)
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.warehouse import Warehouse

COMPANY_UPDATE_COLUMNS = ("company_name", "sector_name", "industry", "listing_date")
REQUIRED_COMPANY_COLUMNS = ["symbol", "company_name"]


def stage_sectors(warehouse: Warehouse, companies: DataFrame) -> StagedLoad:
    """Stage inserts for sectors of incoming or existing companies missing from the dimension."""
    existing_companies = warehouse.table_or_empty(DIM_COMPANY)
    sector_names = companies.select("sector_name").unionByName(
        existing_companies.select("sector_name")
    )
    sector_counts = (
        sector_names.dropna().groupBy("sector_name").agg(count("*").alias("copies"))
    )
    max_id = warehouse.highest_id("sector_id", [DIM_SECTOR])
    incoming_df = with_row_numbers(sector_counts, ["sector_name"], "sector_id", max_id)
    merged_df = upsert(
        warehouse.table_or_empty(DIM_SECTOR), incoming_df, DIM_SECTOR.key, update=[]
    )
    return stage_upsert_result(warehouse, DIM_SECTOR, merged_df, sector_names)


def stage_companies(
    warehouse: Warehouse,
    companies: DataFrame,
    update_columns: Collection[str] = COMPANY_UPDATE_COLUMNS,
) -> StagedLoad:
    """Stage an upsert of each symbol's latest row with a name, updating all columns by default."""
    latest_df = last_per_key(
        companies.dropna(subset=REQUIRED_COMPANY_COLUMNS), ["symbol"], "row_no"
    )
    return _stage_company_merge(warehouse, latest_df, update_columns, companies)


def stage_company_refresh(warehouse: Warehouse, companies: DataFrame) -> StagedLoad:
    """Stage an upsert of names and sectors only. New companies get their first row's industry."""
    incoming_df = (
        companies.dropna(subset=REQUIRED_COMPANY_COLUMNS)
        .groupBy("symbol")
        .agg(
            max_by("company_name", "row_no").alias("company_name"),
            max_by("sector_name", "row_no").alias("sector_name"),
            min_by("industry", "row_no").alias("industry"),
            count("*").alias("copies"),
        )
    )
    return _stage_company_merge(
        warehouse, incoming_df, ["company_name", "sector_name"], companies
    )


def stage_periods(
    warehouse: Warehouse, periods: DataFrame, read: DataFrame
) -> StagedLoad:
    """Stage an upsert of the period dimension, assigning new ids in period name order.

    ``periods`` must have the columns ``fiscal_year``, ``period_name`` and ``copies``.
    """
    distinct_periods = (
        periods.dropna().groupBy(*PERIOD_KEY).agg(F.sum("copies").alias("copies"))
    )
    max_id = warehouse.highest_id("year_id")
    numbered_df = with_row_numbers(
        distinct_periods, ["period_name", "fiscal_year"], "year_id", max_id
    )
    incoming_df = numbered_df.withColumn("sort_order", col("fiscal_year"))
    merged_df = upsert(
        warehouse.table_or_empty(DIM_YEAR), incoming_df, DIM_YEAR.key, ["sort_order"]
    )
    return stage_upsert_result(warehouse, DIM_YEAR, merged_df, read)


def stage_delivered_periods(
    warehouse: Warehouse,
    delivery: Delivery,
    statements: Sequence[RawTable] = RAW_STATEMENTS,
) -> StagedLoad:
    """Stage an upsert of statement periods with a fiscal year. Only distinct labels are parsed."""
    labels = union_all(
        delivery.read(raw_table).select("year") for raw_table in statements
    )
    label_counts = labels.groupBy("year").agg(count("*").alias("copies"))
    period_names = label_counts.select(
        period_name("year").alias("period_name"), "copies"
    )
    periods = period_names.withColumn("fiscal_year", fiscal_year("period_name"))
    return stage_periods(warehouse, periods, labels)


def load_dimensions(
    warehouse: Warehouse,
    delivery: Delivery,
    statements: Sequence[RawTable] = RAW_STATEMENTS,
) -> list[LoadReport]:
    """Load the sector, company and period dimensions for the given statements."""
    companies = read_companies(delivery)
    return load_atomically(
        warehouse,
        lambda: stage_sectors(warehouse, companies),
        lambda: stage_companies(warehouse, companies),
        lambda: stage_delivered_periods(warehouse, delivery, statements),
    )


def read_companies_with_defaults(delivery: Delivery) -> DataFrame:
    """Read the delivery's companies, filling a null sector or industry with ``Unknown``."""
    return read_companies(delivery).fillna(UNKNOWN, ["sector_name", "industry"])


def run_company_load(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str
) -> list[LoadReport]:
    """Upsert incoming companies as full rows and insert any new sectors.

    The delivery is treated as the source of truth, so an updated company loses its listing date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    companies = read_companies(Delivery(spark, delivery_dir))
    return load_atomically(
        warehouse,
        lambda: stage_sectors(warehouse, companies),
        lambda: stage_companies(warehouse, companies),
    )


def run_company_refresh(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str
) -> list[LoadReport]:
    """Update names and sectors and insert new companies.

    Curated industries and listing dates are preserved.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    companies = read_companies_with_defaults(Delivery(spark, delivery_dir))
    return load_atomically(
        warehouse,
        lambda: stage_sectors(warehouse, companies),
        lambda: stage_company_refresh(warehouse, companies),
    )


def run_period_load(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str
) -> list[LoadReport]:
    """Upsert the reporting periods of all incoming statements into the period dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery(spark, delivery_dir)
    return load_atomically(
        warehouse, lambda: stage_delivered_periods(warehouse, delivery)
    )


def preview_company_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension after ``run_company_load``, with each row's load action."""
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    run_company_load(spark, data_dir, scratch_warehouse.folder)
    return _get_company_audit(scratch_warehouse.reopened())


def preview_company_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension after ``run_company_refresh``, with each row's load action."""
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    run_company_refresh(spark, data_dir, scratch_warehouse.folder)
    return _get_company_audit(scratch_warehouse.reopened())


def preview_period_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period dimension after ``run_period_load``, with each row's load action."""
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    run_period_load(spark, data_dir, scratch_warehouse.folder)
    periods = scratch_warehouse.reopened().audited(DIM_YEAR)
    return periods.select(*PERIOD_KEY, "year_id", "sort_order", "load_action")


def _stage_company_merge(
    warehouse: Warehouse,
    companies: DataFrame,
    update_columns: Collection[str],
    read: DataFrame,
) -> StagedLoad:
    max_id = warehouse.highest_id("company_id")
    incoming_df = with_new_ids(companies, DIM_COMPANY.key, "company_id", max_id)
    merged_df = upsert(
        warehouse.table_or_empty(DIM_COMPANY),
        incoming_df,
        DIM_COMPANY.key,
        update_columns,
    )
    return stage_upsert_result(warehouse, DIM_COMPANY, merged_df, read)


def _get_company_audit(warehouse: Warehouse) -> DataFrame:
    companies = warehouse.audited(DIM_COMPANY)
    return companies.select(
        "symbol", "company_id", *COMPANY_UPDATE_COLUMNS, "load_action"
    )
