"""Incrementally update the sector report as statements and restatements arrive.

The report is stored with its running sums and counts. Each batch adds its new rows and subtracts
the rows they replace, which avoids re-aggregating the fact table. All sums are decimals, so the
result does not depend on row order or batch boundaries.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.functions.ratios import margin_pct, ratio
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import (
    AMOUNT_SUM_TYPE,
    DIM_COMPANY,
    PROFIT_LOSS,
    RAW_PROFIT_LOSS,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import TableVersion
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feeds import BatchResult, Feed, create_replay_feed
from tallyhouse.streaming.statements import compute_batch_changes

METRIC_TYPES = {
    "avg_revenue": "double",
    "total_profit": AMOUNT_SUM_TYPE,
    "avg_margin_pct": "double",
    "company_count": "bigint",
}
SUM_TYPES = {
    "revenue": AMOUNT_SUM_TYPE,
    "net_profit": AMOUNT_SUM_TYPE,
    "margin": "decimal(38,12)",
}
RUNNING_TOTAL_TYPES = SUM_TYPES | dict.fromkeys(
    [*(f"{name}_count" for name in SUM_TYPES), "company_count"], "bigint"
)
SECTOR_REPORT = Table(
    "sector_report",
    ["sector_name"],
    {"sector_name": "string"} | METRIC_TYPES | RUNNING_TOTAL_TYPES,
)
COUNTED_COMPANIES = Table("counted_companies", ["company_id"], {"company_id": "bigint"})


def run_sector_report_stream(
    spark: SparkSession, feed: Feed, warehouse_dir: str
) -> list[BatchResult]:
    """Like ``run_statement_stream``, but also refresh the stored sector report in each commit.

    If another job has changed the fact table or company dimension, the totals are rebuilt first.
    """

    def merge_batch(batch: DataFrame) -> BatchResult:
        warehouse = Warehouse(spark, warehouse_dir)
        changes, result = compute_batch_changes(warehouse, batch)
        if result.rows_changed:
            steps = [
                lambda: warehouse.stage_patch(PROFIT_LOSS, changes),
                lambda: _stage_report(warehouse, _compute_deltas(warehouse, changes)),
                lambda: _stage_counted_companies(warehouse, changes),
            ]
            fact, *report_tables = run_concurrently(spark, steps)
            warehouse.commit(
                fact, *report_tables, notes=_get_source_versions(warehouse, fact)
            )
        return result

    results = feed.drain(feed.stream(spark, RAW_PROFIT_LOSS.ddl), merge_batch)
    warehouse = Warehouse(spark, warehouse_dir)
    if not _is_report_current(warehouse):
        source_versions = _get_source_versions(
            warehouse, warehouse.version(PROFIT_LOSS.name)
        )
        warehouse.commit(
            _stage_report(warehouse),
            _stage_counted_companies(warehouse),
            notes=source_versions,
        )
    return results


def read_sector_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read each sector's mean revenue, total profit, mean margin and company count as last refreshed."""
    return (
        Warehouse(spark, warehouse_dir)
        .table(SECTOR_REPORT)
        .select("sector_name", *METRIC_TYPES)
    )


def preview_sector_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived statements into a scratch warehouse and return its sector report."""
    scratch_dir = Warehouse(spark, data_dir).scratch_copy().folder
    run_sector_report_stream(
        spark,
        create_replay_feed(data_dir, RAW_PROFIT_LOSS.name, scratch_dir),
        scratch_dir,
    )
    return read_sector_report(spark, scratch_dir)


def _get_source_versions(warehouse: Warehouse, fact: TableVersion) -> dict[str, str]:
    """Return commit metadata that fingerprints the report's fact and company table versions."""
    paths = "\n".join([*fact.paths, *warehouse.version(DIM_COMPANY.name).paths])
    return {SECTOR_REPORT.name: hashlib.sha256(paths.encode()).hexdigest()}


def _is_report_current(warehouse: Warehouse) -> bool:
    source_versions = _get_source_versions(
        warehouse, warehouse.version(PROFIT_LOSS.name)
    )
    return source_versions.items() <= warehouse.notes.items() and warehouse.has(
        COUNTED_COMPANIES.name
    )


def _get_running_totals(warehouse: Warehouse) -> DataFrame:
    if _is_report_current(warehouse):
        return warehouse.table(SECTOR_REPORT).select(
            "sector_name", *RUNNING_TOTAL_TYPES
        )
    signed_rows = warehouse.table(PROFIT_LOSS).withColumn("sign", lit(1))
    totals = _aggregate_by_company(warehouse, signed_rows).withColumn(
        "company_count", lit(1)
    )
    return totals.drop("company_id")


def _get_counted_companies(warehouse: Warehouse) -> DataFrame:
    """Return the company IDs in the fact table, which are materialized to avoid a scan per batch."""
    if _is_report_current(warehouse):
        return warehouse.table(COUNTED_COMPANIES)
    return warehouse.table(PROFIT_LOSS).select("company_id").distinct()


def _stage_counted_companies(
    warehouse: Warehouse, *incoming: DataFrame
) -> TableVersion:
    companies = union_all(
        df.select("company_id") for df in [_get_counted_companies(warehouse), *incoming]
    )
    return warehouse.stage(COUNTED_COMPANIES.name, companies.distinct())


def _compute_deltas(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Compute a batch's deltas to the totals. A company is counted when its first row arrives."""
    stack_expr = (
        "stack(2, 1, revenue, net_profit, -1, replaces.revenue, replaces.net_profit)"
    )
    signed_rows = changes.selectExpr(
        "company_id", f"{stack_expr} AS (sign, revenue, net_profit)"
    )
    return (
        _aggregate_by_company(warehouse, signed_rows)
        .join(
            _get_counted_companies(warehouse).withColumn("company_count", lit(0)),
            "company_id",
            "left",
        )
        .fillna({"company_count": 1})
        .drop("company_id")
    )


def _aggregate_by_company(warehouse: Warehouse, signed_rows: DataFrame) -> DataFrame:
    df = signed_rows.withColumn("margin", margin_pct().cast(SUM_TYPES["margin"]))
    totals = df.groupBy("company_id").agg(
        *(expr(f"sum(IF(sign > 0, {name}, -{name})) AS {name}") for name in SUM_TYPES),
        *(
            expr(f"sum(IF({name} IS NULL, 0, sign)) AS {name}_count")
            for name in SUM_TYPES
        ),
    )
    return totals.join(warehouse.companies("sector_name"), "company_id", "left")


def _stage_report(
    warehouse: Warehouse, deltas: DataFrame | None = None
) -> TableVersion:
    partial_totals = _get_running_totals(warehouse)
    if deltas is not None:
        partial_totals = partial_totals.unionByName(deltas)
    totals = partial_totals.groupBy("sector_name").agg(
        *(
            coalesce_zero(F.sum(name)).cast(dtype).alias(name)
            for name, dtype in RUNNING_TOTAL_TYPES.items()
        )
    )
    metrics = {
        "avg_revenue": ratio("revenue", "revenue_count"),
        "total_profit": expr("IF(net_profit_count > 0, net_profit, NULL)"),
        "avg_margin_pct": ratio("margin", "margin_count"),
    }
    report = totals.withColumns(metrics).select(*SECTOR_REPORT.columns)
    return warehouse.stage(SECTOR_REPORT.name, report)
