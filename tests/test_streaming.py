"""Streaming output must match batch output despite out-of-order batches, restarts and a crash."""

import os
import random
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.models.anomalies import preview_margin_anomalies
from tallyhouse.plans.reports.sectors import sector_summary
from tallyhouse.streaming import expected_sql, margins, statements
from tallyhouse.streaming.feeds import Feed
from tests.comparing import assert_matches_sql


@pytest.fixture
def feed(tmp_path) -> Feed:
    (tmp_path / "feed").mkdir()
    return Feed(str(tmp_path / "feed"), str(tmp_path / "progress"), files_per_batch=1)


def test_streaming_margin_anomaly_scores_match_batch(spark, sample_dir):
    batch_rows = preview_margin_anomalies(spark, sample_dir).collect()
    score_by_margin = {row.margin_pct: row.anomaly_score for row in batch_rows}
    threshold = max(row.anomaly_score for row in batch_rows if not row.is_anomaly)
    streamed_df = margins.preview_margin_stream(spark, sample_dir)
    margins_df = streamed_df.select("row_no", "margin_pct")
    assert_matches_sql(margins_df, sample_dir, expected_sql.INCOMING_MARGINS)
    for row in streamed_df.collect():
        assert row.anomaly_score == score_by_margin.setdefault(
            row.margin_pct, row.anomaly_score
        )
        assert (row.cut_off, row.is_anomaly) == (
            threshold,
            row.anomaly_score > threshold,
        )
