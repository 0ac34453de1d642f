"""Reliable checkpoints that collect row counts and metrics while writing."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from tallyhouse.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Checkpoint:
    """A materialized DataFrame with its row count and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    observed: Mapping[str, Any] = field(default_factory=dict)


def observe(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``row_count`` and ``metrics`` during the next action.

    Call this immediately before the action so that the metrics come from the final stage, where
    Spark counts each task once even if it is retried.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, expr("count(*) AS row_count"), *metric_columns),
        observation,
    )


def checkpoint(rows: DataFrame, /, **metrics: Column) -> Checkpoint:
    """Materialize ``rows`` for reuse in a reliable checkpoint that survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    observed_df, observation = observe(rows, metrics)
    checkpointed_df = observed_df.checkpoint()
    metric_values = observation.get
    return Checkpoint(checkpointed_df, metric_values.pop("row_count"), metric_values)
