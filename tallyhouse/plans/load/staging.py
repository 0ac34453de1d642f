"""Shared load helpers for staging merged tables, collecting row counts and committing."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.operators.merge import INSERTED, UPDATED
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import TableVersion
from tallyhouse.sources.warehouse import PartitionSelection, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. Each row read is dropped (invalid), duplicate, inserted or updated."""

    table_name: str
    rows_read: int
    rows_dropped: int
    rows_duplicate: int
    rows_inserted: int
    rows_updated: int
    rows_after: int


@dataclass(frozen=True)
class StagedLoad:
    version: TableVersion
    report: LoadReport


def stage_upsert_result(
    warehouse: Warehouse,
    table: Table,
    merged_df: DataFrame,
    source_df: DataFrame,
    affected_partitions: PartitionSelection | None = None,
    is_dealt: bool = False,
) -> StagedLoad:
    """Stage an upsert result to overwrite a table or selected partitions, and report row counts.

    The ``copies`` column of ``merged_df`` holds the number of source rows per incoming key.
    Metrics are observed during the write, so they need no extra scan of the table.
    """
    action = col("load_action")
    metrics = {
        "loadable": coalesce_zero(F.sum("copies")),
        "inserted": count_if(action == INSERTED),
        "updated": count_if(action == UPDATED),
    }
    write = partial(
        warehouse.stage_portion,
        table,
        merged_df,
        affected_partitions,
        is_dealt,
        **metrics
    )
    version, rows_read = run_concurrently(warehouse.spark, [write, source_df.count])
    rows_loadable, rows_inserted, rows_updated = (
        version.observed[name] for name in metrics
    )
    report = LoadReport(
        table_name=table.name,
        rows_read=rows_read,
        rows_dropped=rows_read - rows_loadable,
        rows_duplicate=rows_loadable - rows_inserted - rows_updated,
        rows_inserted=rows_inserted,
        rows_updated=rows_updated,
        rows_after=version.row_count,
    )
    return StagedLoad(version, report)


def commit_loads(warehouse: Warehouse, loads: Iterable[StagedLoad]) -> list[LoadReport]:
    """Commit staged loads atomically and log their reports."""
    loads = list(loads)
    warehouse.commit(*(load.version for load in loads))
    for load in loads:
        log.info("%s", load.report)
    return [load.report for load in loads]


def load_atomically(
    warehouse: Warehouse, *steps: Callable[[], StagedLoad]
) -> list[LoadReport]:
    """Stage independent loads concurrently, then commit them atomically."""
    return commit_loads(warehouse, run_concurrently(warehouse.spark, steps))
