"""Read and upsert the score table and its health label dimension."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit

from tallyhouse.functions.display import first_matching_label
from tallyhouse.operators.frames import dataframe_from_rows
from tallyhouse.operators.merge import INSERTED, KEPT, upsert
from tallyhouse.schemas import DIM_HEALTH_LABEL, FACT_KEY, SCORES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import TableVersion
from tallyhouse.sources.warehouse import Warehouse

# Ordered from best to worst. A new warehouse assigns IDs in this order, starting at 1.
HEALTH_LABELS = ["EXCELLENT", "GOOD", "AVERAGE", "WEAK"]
PROBABILITY_TYPE = SCORES.columns["probability_score"]


def health_label(score: Column, thresholds: Sequence[float | None]) -> Column:
    """Return the best label whose threshold the score meets. Thresholds must be descending."""
    *higher_labels, lowest_label = HEALTH_LABELS
    return first_matching_label(
        zip((score >= t for t in thresholds), higher_labels, strict=True), lowest_label
    )


def build_label_dimension(warehouse: Warehouse) -> DataFrame:
    """Return the stored label dimension with any missing health labels added under new IDs."""
    defaults_df = dataframe_from_rows(
        warehouse.spark, enumerate(HEALTH_LABELS, 1), DIM_HEALTH_LABEL.ddl
    )
    max_id = warehouse.highest_id("health_id", [DIM_HEALTH_LABEL])
    existing_df = warehouse.table_or_empty(DIM_HEALTH_LABEL)
    missing_df = defaults_df.join(existing_df, "health_label", "left_anti")
    return existing_df.unionByName(
        missing_df.withColumn("health_id", col("health_id") + max_id)
    )


def with_labels(df: DataFrame, warehouse: Warehouse, join_key: str) -> DataFrame:
    """Join the label dimension on ``health_label`` or ``health_id`` to add the other column."""
    labels_df = build_label_dimension(warehouse)
    return df.join(
        broadcast(labels_df) if warehouse.is_small(DIM_HEALTH_LABEL) else labels_df,
        join_key,
    )


def read_stored_scores(warehouse: Warehouse) -> DataFrame:
    """Read the score table with ``health_label`` added. It is empty until the first scoring run."""
    return with_labels(warehouse.table_or_empty(SCORES), warehouse, "health_id")


def stage_scores(
    warehouse: Warehouse,
    scores_df: DataFrame,
    run_time: datetime | None,
    overwrite: bool = True,
) -> list[TableVersion]:
    """Stage the label dimension and an upsert of ``scores_df`` into the score table.

    Only inserted or updated rows get ``run_time`` (in UTC, defaulting to now) as their prediction
    date. If ``overwrite`` is false, the merge is insert-only. ``scores_df`` supplies
    ``probability_score`` and ``health_label``; it is read twice and should be checkpointed.
    """
    run_time = run_time or datetime.now(UTC)
    if run_time.tzinfo:
        run_time = run_time.astimezone(UTC).replace(tzinfo=None)
    incoming_df = with_labels(scores_df, warehouse, "health_label").select(
        *FACT_KEY,
        "health_id",
        col("probability_score").cast(PROBABILITY_TYPE),
        lit(run_time.isoformat()).cast("timestamp_ntz").alias("prediction_date"),
    )
    update_cols = list(SCORES.columns) if overwrite else []
    existing_df = warehouse.table_or_empty(SCORES)
    # Existing scores for periods outside this run bypass the outer join and its shuffle.
    periods_df = broadcast(scores_df.select("year_id").distinct())
    affected_df = existing_df.join(periods_df, "year_id", "left_semi").select(
        *existing_df.columns
    )
    unaffected_df = existing_df.join(periods_df, "year_id", "left_anti").withColumn(
        "load_action", lit(KEPT)
    )
    merged_df = upsert(affected_df, incoming_df, SCORES.key, update_cols).unionByName(
        unaffected_df
    )
    inserted_count = count_if(col("load_action") == INSERTED)
    return run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.stage(
                DIM_HEALTH_LABEL.name, build_label_dimension(warehouse)
            ),
            lambda: warehouse.stage(SCORES.name, merged_df, inserted=inserted_count),
        ],
    )


def refresh_scores(
    warehouse: Warehouse, scores_df: DataFrame, run_time: datetime | None
) -> None:
    """Upsert and commit a scoring run. Unmatched existing rows keep their score, label and date."""
    warehouse.commit(*stage_scores(warehouse, scores_df, run_time))
