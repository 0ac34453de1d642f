"""Clean raw company rows and build the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, lit, struct, upper

from tallyhouse.functions.cells import single_line_text, symbol, text
from tallyhouse.functions.periods import fiscal_year
from tallyhouse.operators.frames import named
from tallyhouse.operators.merge import last_per_key
from tallyhouse.operators.ranking import with_row_numbers
from tallyhouse.plans.clean.statements import (
    normalize_statement_keys,
    parse_amount_columns,
)
from tallyhouse.schemas import (
    AMOUNT_TYPE,
    ANALYSIS,
    DIM_COMPANY,
    DIM_SECTOR,
    PERIOD_KEY,
    RAW_COMPANIES,
    RAW_PROFIT_LOSS,
    UNKNOWN,
)
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.store import TableStore

# Columns of the analysis fact table that company rows do not supply.
MARKET_METRIC_COLUMNS = [
    "market_cap",
    "current_price",
    "stock_pe",
    "dividend_yield",
    "interest_coverage",
]


def read_companies(delivery: Delivery) -> DataFrame:
    """Read all raw company rows using the dimension's column names; missing values are null."""
    return delivery.read(RAW_COMPANIES).select(
        "row_no",
        symbol("id").alias("symbol"),
        text("company_name").alias("company_name"),
        text("sector").alias("sector_name"),
        text("industry").alias("industry"),
    )


def get_static_metrics(delivery: Delivery) -> DataFrame:
    """Return the face value, book value, ROCE and ROE from the latest row for each symbol."""
    companies_df = delivery.read(RAW_COMPANIES).select(
        symbol("id").alias("symbol"), "row_no", *RAW_COMPANIES.amounts
    )
    latest_df = last_per_key(companies_df, ["symbol"], "row_no").filter(
        "symbol IS NOT NULL"
    )
    return latest_df.select("symbol", *named(parse_amount_columns(RAW_COMPANIES)))


def clean_company_text(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Normalize text to one line, upper-case symbols and fill in missing sectors and industries.

    Rows without a symbol are dropped; duplicate symbols are kept.
    """
    raw_df = Delivery(spark, delivery_dir).read(RAW_COMPANIES)
    cleaned_df = raw_df.select(
        "row_no",
        upper(single_line_text("id")).alias("symbol"),
        *(
            single_line_text(name).alias(name)
            for name in ["company_name", "sector", "industry"]
        ),
    )
    return cleaned_df.filter("symbol IS NOT NULL").fillna(
        UNKNOWN, ["sector", "industry"]
    )


def run_sector_dimension_build(
    spark: SparkSession, delivery_dir: str, clean_dir: str
) -> int:
    """Write the sector dimension, with IDs from 1 in name order, and return the row count."""
    sectors_df = (
        read_companies(Delivery(spark, delivery_dir))
        .select("sector_name")
        .fillna(UNKNOWN)
    )
    dimension_df = with_row_numbers(sectors_df.distinct(), ["sector_name"], "sector_id")
    return (
        TableStore(spark, clean_dir)
        .write(DIM_SECTOR.name, dimension_df, "csv")
        .rows_written
    )


def run_company_dimension_build(
    spark: SparkSession, delivery_dir: str, clean_dir: str
) -> int:
    """Write ``clean_company_text`` output as the clean company table and return the row count."""
    companies_df = clean_company_text(spark, delivery_dir).withColumnRenamed(
        "sector", "sector_name"
    )
    return (
        TableStore(spark, clean_dir)
        .write(DIM_COMPANY.name, companies_df, "csv")
        .rows_written
    )


def run_company_snapshot(spark: SparkSession, delivery_dir: str, clean_dir: str) -> int:
    """Write the clean analysis table from static company metrics and return the row count.

    The metrics are undated, so they are assigned to the company's latest profit-and-loss period
    in the delivery. A period without a fiscal year is used only if there is no other.
    """
    delivery = Delivery(spark, delivery_dir)
    periods_df = normalize_statement_keys(delivery.read(RAW_PROFIT_LOSS)).select(
        "symbol",
        "row_no",
        "period_name",
        fiscal_year("period_name").alias("fiscal_year"),
    )
    latest_year_first_row_order = struct("fiscal_year", bitwise_not("row_no"))
    latest_df = last_per_key(periods_df, ["symbol"], latest_year_first_row_order)
    snapshot_df = (
        get_static_metrics(delivery)
        .join(latest_df, "symbol", "left")
        .select("symbol", *PERIOD_KEY, *RAW_COMPANIES.amounts.values())
        .withColumns(dict.fromkeys(MARKET_METRIC_COLUMNS, lit(None).cast(AMOUNT_TYPE)))
    )
    return (
        TableStore(spark, clean_dir)
        .write(ANALYSIS.name, snapshot_df, "csv")
        .rows_written
    )


def preview_sector_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_sector_dimension_build`` in a scratch directory and return the output table."""
    clean_dir = create_scratch_dir(spark)
    run_sector_dimension_build(spark, data_dir, clean_dir)
    return TableStore(spark, clean_dir).read(DIM_SECTOR.name)


def preview_company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_company_snapshot`` in a scratch directory and return the output table."""
    clean_dir = create_scratch_dir(spark)
    run_company_snapshot(spark, data_dir, clean_dir)
    return TableStore(spark, clean_dir).read(ANALYSIS.name)
