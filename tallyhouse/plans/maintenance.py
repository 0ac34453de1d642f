"""Nightly pipeline: load the delivery, compute health scores and detect margin anomalies."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.load.keys import with_natural_keys
from tallyhouse.plans.load.nightly import run_nightly_load
from tallyhouse.plans.models.anomalies import MARGIN_ANOMALIES, run_margin_anomalies
from tallyhouse.plans.scoring.health import run_health_scoring
from tallyhouse.plans.scoring.score_table import read_stored_scores
from tallyhouse.schemas import FACT_KEY, PERIOD_KEY
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROGRESS_STATE_KEY = "maintenance"


class StageFailedError(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages do not run."""


@dataclass(frozen=True)
class StageOutcome:
    """Result of a stage. ``attempts`` is 0 if it had already completed before the run resumed."""

    stage: str
    attempts: int
    summary: str


def run_nightly_maintenance(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    retries: int = 3,
    retry_delay_seconds: float = 300,
) -> list[StageOutcome]:
    """Run load, scoring and anomaly detection in sequence, retrying failed stages.

    Completed stages are recorded in the warehouse, so restarting with the same ``run_time``
    resumes the run. Every stage is idempotent, so it is safe to resume after a failure anywhere.
    """

    def load_delivery() -> str:
        reports = run_nightly_load(spark, delivery_dir, warehouse_dir)
        rows_inserted = sum(report.rows_inserted for report in reports)
        return f"{rows_inserted} rows inserted, {sum(r.rows_updated for r in reports)} updated"

    def compute_scores() -> str:
        result = run_health_scoring(spark, warehouse_dir, run_time)
        return f"{result.score_count} scores, {result.insight_count} insights"

    def detect_anomalies() -> str:
        result = run_margin_anomalies(spark, warehouse_dir)
        return f"{result.anomaly_count} anomalies among {result.row_count} rows"

    run_id = run_time.isoformat()
    completed_stages = (
        Warehouse(spark, warehouse_dir)
        .notes.get(PROGRESS_STATE_KEY, {})
        .get(run_id, {})
    )
    outcomes = []
    for stage, stage_fn in {
        "load": load_delivery,
        "scoring": compute_scores,
        "anomalies": detect_anomalies,
    }.items():
        if stage in completed_stages:
            outcome = StageOutcome(stage, 0, completed_stages[stage])
        else:
            outcome = _run_with_retries(stage, stage_fn, retries, retry_delay_seconds)
            completed_stages[stage] = outcome.summary
            Warehouse(spark, warehouse_dir).commit(
                notes={PROGRESS_STATE_KEY: {run_id: completed_stages}}
            )
        log.info("%s", outcome)
        outcomes.append(outcome)
    return outcomes


def preview_nightly_maintenance(
    spark: SparkSession, data_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Return the scores after ``run_nightly_maintenance``, with their margin anomaly flags."""
    scratch_warehouse = Warehouse(spark, data_dir).scratch_copy()
    run_nightly_maintenance(
        spark,
        delivery_dir or data_dir,
        scratch_warehouse.folder,
        datetime.now(UTC),
        retry_delay_seconds=0,
    )
    loaded_warehouse = scratch_warehouse.reopened()
    scores_with_flags = read_stored_scores(loaded_warehouse).join(
        loaded_warehouse.table(MARGIN_ANOMALIES), FACT_KEY
    )
    return with_natural_keys(scores_with_flags, loaded_warehouse).select(
        "symbol", *PERIOD_KEY, "probability_score", "health_label", "is_anomaly"
    )


def _run_with_retries(
    stage: str, stage_fn: Callable[[], str], retries: int, delay_seconds: float
) -> StageOutcome:
    attempt = 1
    while True:
        try:
            return StageOutcome(stage, attempt, stage_fn())
        except Exception as error:
            if attempt > retries:
                raise StageFailedError(
                    f"The {stage} stage failed {attempt} times"
                ) from error
            log.exception(
                "Attempt %d of the %s stage failed; trying again", attempt, stage
            )
        time.sleep(delay_seconds)
        attempt += 1
