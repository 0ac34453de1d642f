"""Incrementally update the profit-and-loss fact table as statement files arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct

from tallyhouse.functions.ratios import derived_metrics
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.merge import with_new_ids
from tallyhouse.plans.clean.statements import get_latest_statements
from tallyhouse.plans.load.facts import build_zero_filled_amounts
from tallyhouse.plans.load.keys import with_surrogate_keys
from tallyhouse.schemas import FACT_KEY, PROFIT_LOSS, RAW_PROFIT_LOSS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feeds import BatchResult, Feed, create_replay_feed

log = logging.getLogger(__name__)


def compute_batch_changes(
    warehouse: Warehouse, batch: DataFrame
) -> tuple[DataFrame, BatchResult]:
    """Return the batch's inserts and updates by company and period, along with its row counts.

    The fact table records each row's position in the feed, so a late-arriving older row never
    overwrites a newer one and replaying a batch is a no-op. Each returned row has a ``replaces``
    struct with the stored values it supersedes, if any.
    """
    keyed = checkpoint(
        with_surrogate_keys(get_latest_statements(batch, RAW_PROFIT_LOSS), warehouse),
        unmapped=expr("coalesce(sum(IF(is_mapped, 0, copies)), 0)"),
    )
    unmapped_count = keyed.observed["unmapped"]
    if unmapped_count:
        log.warning(
            "%d arriving rows name an unknown company or period", unmapped_count
        )

    incoming = keyed.rows.filter("is_mapped").select(
        *FACT_KEY,
        col("row_no").alias("source_row_no"),
        *build_zero_filled_amounts(RAW_PROFIT_LOSS)
    )
    existing = warehouse.matching(PROFIT_LOSS, incoming).select(
        *FACT_KEY,
        struct("id", "source_row_no", "revenue", "net_profit").alias("replaces")
    )
    changes = checkpoint(
        with_new_ids(
            incoming, FACT_KEY, "id", warehouse.highest_id("id", [PROFIT_LOSS])
        )
        .join(existing, FACT_KEY, "left")
        .filter(
            "replaces.source_row_no IS NULL OR replaces.source_row_no < source_row_no"
        )
        .withColumns(
            {"id": coalesce("replaces.id", "id"), **derived_metrics(PROFIT_LOSS, 0.0)}
        )
    )
    return changes.rows, BatchResult(changes.count, unmapped_count)


def run_statement_stream(
    spark: SparkSession, feed: Feed, warehouse_dir: str
) -> list[BatchResult]:
    """Upsert the statements that have arrived since the last run, one commit per batch.

    Dimensions are not modified; rows for unknown companies or periods are counted and skipped.
    """

    def merge_batch(batch: DataFrame) -> BatchResult:
        warehouse = Warehouse(spark, warehouse_dir)
        changes, result = compute_batch_changes(warehouse, batch)
        if result.rows_changed:
            warehouse.commit(warehouse.stage_patch(PROFIT_LOSS, changes))
        return result

    return feed.drain(feed.stream(spark, RAW_PROFIT_LOSS.ddl), merge_batch)


def preview_statement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived statements into a scratch warehouse and return its profit-and-loss facts."""
    scratch = Warehouse(spark, data_dir).scratch_copy()
    run_statement_stream(
        spark,
        create_replay_feed(data_dir, RAW_PROFIT_LOSS.name, scratch.folder),
        scratch.folder,
    )
    fact = scratch.reopened().table(PROFIT_LOSS)
    return fact.select(*FACT_KEY, *RAW_PROFIT_LOSS.stored_amounts, "source_row_no")
