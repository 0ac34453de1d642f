"""Parse landed analyst files (growth summaries, pros and cons) into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.cells import growth_horizon, growth_rate, symbol, text
from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.extract.csv_datasets import DATASETS, read_dataset
from tallyhouse.schemas import PROS_CONS
from tallyhouse.session import create_scratch_dir
from tallyhouse.sources.landing import get_landing_archive_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse

LINEAGE_COLUMNS = ["file_path", "line_no"]


def parse_growth_rates(spark: SparkSession, landing_path: str) -> DataFrame:
    """Parse each growth cell, such as ``5 Years: 12%``, into a row with a numeric horizon and rate.

    Cells without a horizon in years, such as ``TTM: 4%``, produce a row with nulls.
    """
    _, _, *metric_cols = DATASETS["analysis"]
    analysis_df = read_dataset(spark, landing_path, "analysis")
    id_cols = [*LINEAGE_COLUMNS, symbol("company_id").alias("symbol")]
    return analysis_df.unpivot(id_cols, metric_cols, "metric", "cell").select(
        *LINEAGE_COLUMNS,
        "metric",
        "symbol",
        growth_horizon("cell").alias("horizon_years"),
        growth_rate("cell").alias("rate"),
    )


def parse_archived_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``parse_growth_rates`` to the landing archive in ``data_dir``."""
    return parse_growth_rates(spark, get_landing_archive_path(data_dir))


def run_remark_split(
    spark: SparkSession, landing_path: str, warehouse_dir: str, clean_dir: str
) -> int:
    """Write one row per pro or con, with its company ID, and return the row count.

    Remarks with an unknown symbol are kept with a null ``company_id``, since the company may be
    listed later.
    """
    remarks_df = read_dataset(spark, landing_path, "prosandcons").select(
        *LINEAGE_COLUMNS,
        symbol("company_id").alias("symbol"),
        expr("stack(2, 'PROS', pros, 'CONS', cons) AS (point_type, cell)"),
    )
    non_empty_df = remarks_df.withColumn("point", text("cell")).filter(
        "point IS NOT NULL"
    )
    company_lookup = Lookup.of(Warehouse(spark, warehouse_dir).companies("symbol"))
    points_df = company_lookup.joined_to(non_empty_df, ["symbol"], "left").select(
        *LINEAGE_COLUMNS, "point_type", "symbol", "company_id", "point"
    )
    return (
        TableStore(spark, clean_dir)
        .write(PROS_CONS.name, points_df, "csv")
        .rows_written
    )


def preview_remark_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_remark_split`` in a scratch directory and return the output table."""
    clean_dir = create_scratch_dir(spark)
    run_remark_split(spark, get_landing_archive_path(data_dir), data_dir, clean_dir)
    return TableStore(spark, clean_dir).read(PROS_CONS.name)
