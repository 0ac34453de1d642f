"""Read landed CSV files with predefined schemas."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, regexp_replace, size, when

from tallyhouse.functions.cells import text, trimmed
from tallyhouse.functions.csv_text import split_csv
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import dataframe_from_records
from tallyhouse.session import create_scratch_dir, run_concurrently
from tallyhouse.sources.landing import (
    file_name,
    get_landing_archive_path,
    read_lines,
    read_named_files,
    with_header_flag,
)
from tallyhouse.sources.store import TableStore, TableVersion

log = logging.getLogger(__name__)

# Columns of each dataset, all strings. Source files are named <dataset>.csv.
DATASETS = {
    "analysis": [
        "id",
        "company_id",
        "compounded_sales_growth",
        "compounded_profit_growth",
        "stock_price_cagr",
        "roe",
    ],
    "prosandcons": ["id", "company_id", "pros", "cons"],
    "documents": ["id", "company_id", "year", "annual_report"],
}
MALFORMED_LINES = "malformed_lines"


@dataclass(frozen=True)
class DatasetScan:
    dataset: str
    file_count: int
    row_count: int
    malformed_count: int
    missing_cells: int


def read_dataset(spark: SparkSession, landing_path: str, dataset: str) -> DataFrame:
    """Read a dataset's well-formed records with their lineage and declared columns."""
    lines = with_header_flag(read_named_files(spark, landing_path, f"{dataset}.csv"))
    return _records(lines.withColumn("cells", split_csv("line_text")), dataset)


def run_csv_scan(
    spark: SparkSession, landing_path: str, raw_dir: str
) -> list[DatasetScan]:
    """Write each dataset's well-formed records as a table and quarantine malformed lines.

    A line with too many or too few fields has misaligned columns, so it is kept as raw text for
    manual review. A dataset without files produces an empty table.
    """
    store = TableStore(spark, raw_dir)
    landed_df = (
        read_lines(spark, landing_path, ".csv")
        .withColumn("dataset", regexp_replace(file_name(), r"\.csv\z", ""))
        .filter(col("dataset").isin(list(DATASETS)))
    )
    lines_checkpoint = checkpoint(
        with_header_flag(landed_df).withColumn("cells", split_csv("line_text")),
        **{
            name: count_if((col("dataset") == name) & col("is_header"))
            for name in DATASETS
        },
    )
    malformed_version, *dataset_versions = run_concurrently(
        spark,
        [partial(_stage_malformed, store, lines_checkpoint.rows)]
        + [
            partial(_stage_records, store, lines_checkpoint.rows, name)
            for name in DATASETS
        ],
    )
    store.commit(malformed_version, *dataset_versions)

    scans = []
    for version in dataset_versions:
        file_count = lines_checkpoint.observed[version.name]
        if not file_count:
            log.warning(
                "There is no %s.csv in %s; its table is empty",
                version.name,
                landing_path,
            )
        counts = (
            version.rows_written,
            malformed_version.observed[version.name],
            version.observed["missing"],
        )
        scans.append(DatasetScan(version.name, file_count, *counts))
    return scans


def preview_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_csv_scan`` in a scratch directory and return the counts for each dataset."""
    scans = run_csv_scan(
        spark, get_landing_archive_path(data_dir), create_scratch_dir(spark)
    )
    return dataframe_from_records(spark, DatasetScan, scans)


def _records(lines: DataFrame, dataset: str) -> DataFrame:
    columns = DATASETS[dataset]
    cell_exprs = (
        f"get(cells, {index}) AS {name}" for index, name in enumerate(columns)
    )
    valid_df = lines.filter(f"NOT is_header AND size(cells) = {len(columns)}")
    return valid_df.selectExpr("file_path", "line_no", *cell_exprs)


def _stage_records(store: TableStore, lines: DataFrame, dataset: str) -> TableVersion:
    records_df = _records(lines.filter(col("dataset") == dataset), dataset)
    missing_count = sum(count_if(text(name).isNull()) for name in DATASETS[dataset])
    return store.stage(dataset, records_df, missing=missing_count)


def _stage_malformed(store: TableStore, lines: DataFrame) -> TableVersion:
    dataset_filters = {name: col("dataset") == name for name in DATASETS}
    expected_width = coalesce(
        *(when(dataset_filters[name], len(DATASETS[name])) for name in DATASETS)
    )
    is_data = ~col("is_header") & (trimmed("line_text") != "")
    malformed_df = lines.filter(is_data & (size("cells") != expected_width))
    return store.stage(
        MALFORMED_LINES,
        malformed_df.select("dataset", "file_path", "line_no", "line_text"),
        **{name: count_if(dataset_filters[name]) for name in DATASETS},
    )
