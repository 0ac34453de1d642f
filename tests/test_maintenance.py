from datetime import datetime
from types import SimpleNamespace

import pytest

from tallyhouse.plans import maintenance
from tallyhouse.plans.models.anomalies import MARGIN_ANOMALIES
from tallyhouse.schemas import WAREHOUSE_TABLES

RUN_TIMESTAMP = datetime(2025, 6, 6)
OUTPUT_TABLES = [*WAREHOUSE_TABLES, MARGIN_ANOMALIES]


def test_retries_transient_failure_and_resets_attempts_on_next_run(
    spark, tmp_path, monkeypatch
):
    divisors = iter([0, 1, 1])
    empty_result = SimpleNamespace(
        score_count=0, insight_count=0, anomaly_count=0, row_count=0
    )
    monkeypatch.setattr(
        maintenance, "run_nightly_load", lambda *_: [] * (1 // next(divisors))
    )
    monkeypatch.setattr(maintenance, "run_health_scoring", lambda *_: empty_result)
    monkeypatch.setattr(maintenance, "run_margin_anomalies", lambda *_: empty_result)
    for run_time, expected_attempts in {
        RUN_TIMESTAMP: [2, 1, 1],
        datetime(2025, 6, 7): [1, 1, 1],
    }.items():
        outcomes = maintenance.run_nightly_maintenance(
            spark, tmp_path, tmp_path, run_time, 3, 0
        )
        assert [outcome.attempts for outcome in outcomes] == expected_attempts
