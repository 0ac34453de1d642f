"""ETL pipeline from database dumps to the profit-and-loss fact table.

Each stage reads the previous stage's output, so they can run together or one at a time.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.functions.periods import fiscal_year
from tallyhouse.functions.ratios import margin_pct
from tallyhouse.operators.frames import named
from tallyhouse.operators.merge import last_per_key
from tallyhouse.plans.clean.statements import (
    normalize_statement_keys,
    parse_amount_columns,
)
from tallyhouse.plans.extract.dump_tables import (
    TUPLE_ORDER_COLUMNS,
    parse_dump_rows,
    read_dump_tables,
    run_dump_extract,
)
from tallyhouse.plans.load.facts import stage_fact
from tallyhouse.plans.load.keys import with_exact_surrogate_keys
from tallyhouse.plans.load.partial import EARNINGS_LOAD
from tallyhouse.plans.load.staging import LoadReport, commit_loads
from tallyhouse.schemas import FACT_KEY, PERIOD_KEY, PROFIT_LOSS, RAW_PROFIT_LOSS
from tallyhouse.session import create_scratch_dir, run_concurrently
from tallyhouse.sources.landing import get_landing_archive_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DumpTransformResult:
    rows_cleaned: int
    wrong_width: int


@dataclass(frozen=True)
class DumpPipelineResult:
    extracted: dict[str, int]
    transformed: DumpTransformResult
    loaded: LoadReport


def run_dump_transform(
    spark: SparkSession, raw_dir: str, clean_dir: str
) -> DumpTransformResult:
    """Parse the extracted profit-and-loss rows into typed columns.

    Rows with the wrong number of fields are counted and skipped.
    """
    parsed_df = parse_dump_rows(read_dump_tables(spark, raw_dir), RAW_PROFIT_LOSS)
    valid_df = normalize_statement_keys(parsed_df.filter("fits"))
    typed_columns = {
        "fiscal_year": fiscal_year("period_name"),
        **parse_amount_columns(RAW_PROFIT_LOSS),
    }
    cleaned_df = valid_df.select(
        *TUPLE_ORDER_COLUMNS, "symbol", "period_name", *named(typed_columns)
    )

    store = TableStore(spark, clean_dir)
    malformed_df = parsed_df.filter("NOT fits")
    write_result, malformed_count = run_concurrently(
        spark,
        [lambda: store.write(PROFIT_LOSS.name, cleaned_df, "csv"), malformed_df.count],
    )
    if malformed_count:
        log.warning("%d tuples have the wrong number of cells", malformed_count)
    return DumpTransformResult(write_result.rows_written, malformed_count)


def run_dump_load(
    spark: SparkSession, clean_dir: str, warehouse_dir: str
) -> LoadReport:
    """Upsert earnings from the latest transformed row for each known company and period.

    The dividend payout in dumps is unreliable, so its existing value is preserved.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = TableStore(spark, clean_dir).read(PROFIT_LOSS.name)
    latest_df = last_per_key(
        source_df, ["symbol", *PERIOD_KEY], struct(*TUPLE_ORDER_COLUMNS)
    )
    incoming_df = with_exact_surrogate_keys(latest_df, warehouse).select(
        *FACT_KEY, "copies", *EARNINGS_LOAD.update
    )
    staged_load = stage_fact(
        warehouse, PROFIT_LOSS, incoming_df, EARNINGS_LOAD.update, source_df
    )
    commit_loads(warehouse, [staged_load])
    return staged_load.report


def run_dump_to_warehouse(
    spark: SparkSession,
    dump_path: str,
    raw_dir: str,
    clean_dir: str,
    warehouse_dir: str,
) -> DumpPipelineResult:
    """Run extract, transform and load in sequence. The pipeline is idempotent."""
    return DumpPipelineResult(
        run_dump_extract(spark, dump_path, raw_dir),
        run_dump_transform(spark, raw_dir, clean_dir),
        run_dump_load(spark, clean_dir, warehouse_dir),
    )


def preview_dump_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit-and-loss fact table after ``run_dump_to_warehouse``."""
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    raw_dir = create_scratch_dir(spark)
    clean_dir = create_scratch_dir(spark)
    run_dump_to_warehouse(
        spark,
        get_landing_archive_path(data_dir),
        raw_dir,
        clean_dir,
        scratch_warehouse.folder,
    )
    metric_columns = [
        *RAW_PROFIT_LOSS.stored_amounts,
        margin_pct().alias("net_profit_margin_pct"),
    ]
    return (
        scratch_warehouse.reopened()
        .audited(PROFIT_LOSS)
        .select(*FACT_KEY, *metric_columns, "load_action")
    )
