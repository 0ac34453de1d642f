"""Extract SQL dumps into raw CSV tables without restoring them to a database."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, size

from tallyhouse.operators.checkpoints import Checkpoint, checkpoint
from tallyhouse.schemas import RAW_COMPANIES, SOURCE_TABLES, RawTable
from tallyhouse.session import create_scratch_dir, run_concurrently
from tallyhouse.sources.dumps import parse_insert_tuples
from tallyhouse.sources.landing import get_landing_archive_path, read_named_files
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

DUMP_NAME = "dump.sql"
# CSV output partitioned by source table. Each row has its lineage columns, cell_count, and
# cell_1 to cell_N, where N is the maximum tuple width across all tables.
DUMP_TABLES = "dump_tables"
TUPLE_ORDER_COLUMNS = ["file_path", "line_no", "tuple_no"]


class EmptyDumpError(ValueError):
    """Raised when no dump exists or none contains an INSERT statement."""


def run_dump_extract(
    spark: SparkSession, dump_path: str, raw_dir: str, dump_name: str = DUMP_NAME
) -> dict[str, int]:
    """Write all INSERT rows as CSV partitioned by table and return the row count per table.

    A dump without rows most likely means a broken export, so it fails the job and leaves the
    previous extract in place.
    """
    store = TableStore(spark, raw_dir)
    tuples_checkpoint = _checkpoint_with_width(
        parse_insert_tuples(read_named_files(spark, dump_path, dump_name))
    )
    if not tuples_checkpoint.count:
        raise EmptyDumpError(f"No {dump_name} with an INSERT statement in {dump_path}")
    return _write_tables(store, tuples_checkpoint)


def run_listed_table_extract(
    spark: SparkSession,
    dump_path: str,
    raw_dir: str,
    tables: Sequence[str] = SOURCE_TABLES,
    dump_name: str = DUMP_NAME,
) -> dict[str, int]:
    """Extract only ``tables``, with NULLs as empty strings, and return the row count per table.

    Only statements in the dump tool's own format (backtick-quoted name, no column list) are
    extracted, because only their values are guaranteed to be in the table's column order.
    """
    store = TableStore(spark, raw_dir)
    insert_prefixes = [f"INSERT INTO `{table}` VALUES" for table in tables]
    tuples_df = (
        parse_insert_tuples(read_named_files(spark, dump_path, dump_name))
        .filter(col("head").isin(insert_prefixes))
        .withColumn(
            "cells", expr("transform(cells, cell -> IF(cell = 'NULL', '', cell))")
        )
    )
    row_counts = _write_tables(store, _checkpoint_with_width(tuples_df))
    for table in tables:
        if table.lower() not in row_counts:
            log.warning("The dumps hold no rows for %s", table)
    return row_counts


def read_dump_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read extracted tuples with their lineage and ``table_name``; nulls become empty strings."""
    df = TableStore(spark, raw_dir).read(DUMP_TABLES)
    lineage_cols = [*TUPLE_ORDER_COLUMNS, "table_name"]
    cell_exprs = (
        coalesce(name, lit("")) for name in df.drop(*lineage_cols, "cell_count").columns
    )
    return df.select(
        *lineage_cols, F.slice(array(*cell_exprs), 1, col("cell_count")).alias("cells")
    )


def get_default_dump_columns(raw: RawTable) -> list[str]:
    """Return the column order assumed for an INSERT without a column list.

    Financial statement tables start with the source system's ID.
    """
    return raw.cells if raw is RAW_COMPANIES else ["source_id", *raw.cells]


def parse_dump_rows(tuples_df: DataFrame, raw: RawTable) -> DataFrame:
    """Expand a raw table's tuples into named columns with lineage; ``fits`` flags a valid width."""
    column_names = get_default_dump_columns(raw)
    return tuples_df.filter(col("table_name") == raw.file_stem).selectExpr(
        *TUPLE_ORDER_COLUMNS,
        f"size(cells) = {len(column_names)} AS fits",
        *(f"get(cells, {column_names.index(name)}) AS {name}" for name in raw.cells),
    )


def preview_dump_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_dump_extract`` in a scratch directory; return its tuples with empty cells as null."""
    raw_dir = create_scratch_dir(spark)
    run_dump_extract(spark, get_landing_archive_path(data_dir), raw_dir)
    empty_as_null = expr("transform(cells, cell -> IF(cell = '', NULL, cell))")
    return read_dump_tables(spark, raw_dir).withColumn("cells", empty_as_null)


def preview_listed_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_listed_table_extract`` in a scratch directory and return the extracted tuples."""
    raw_dir = create_scratch_dir(spark)
    run_listed_table_extract(spark, get_landing_archive_path(data_dir), raw_dir)
    return read_dump_tables(spark, raw_dir)


def _checkpoint_with_width(tuples_df: DataFrame) -> Checkpoint:
    return checkpoint(tuples_df.drop("head"), width=F.max(size("cells")))


def _write_tables(store: TableStore, tuples_checkpoint: Checkpoint) -> dict[str, int]:
    """Write the tuples partitioned by table name and return the row count per partition."""
    max_width = tuples_checkpoint.observed["width"] or 1
    cell_exprs = (
        f"get(cells, {index}) AS cell_{index + 1}" for index in range(max_width)
    )
    output_df = tuples_checkpoint.rows.selectExpr(
        *TUPLE_ORDER_COLUMNS, "size(cells) AS cell_count", *cell_exprs, "table_name"
    )
    tasks = [
        lambda: store.stage(DUMP_TABLES, output_df, "csv", ["table_name"]),
        output_df.groupBy("table_name").count().collect,
    ]
    staged_version, collected_counts = run_concurrently(store.spark, tasks)
    store.commit(staged_version)
    row_counts = dict(sorted(collected_counts))
    log.info("Rows extracted per table: %s", row_counts)
    return row_counts
