"""Test the physical plan properties that determine scalability."""

import re

import pytest

from tallyhouse.plans.analysis import explore, peers
from tallyhouse.plans.clean.statements import get_latest_statements
from tallyhouse.plans.measures.dashboards import compute_measures_in_context
from tallyhouse.plans.models.forecasts import (
    company_revenue_forecasts,
    compute_market_trend,
)
from tallyhouse.plans.reports.companies import build_company_detail_page
from tallyhouse.plans.scoring.features import MARKET_FEATURES, scoring_features
from tallyhouse.schemas import FACT_KEY, PROFIT_LOSS, RAW_PROFIT_LOSS
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.warehouse import Warehouse


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))


@pytest.mark.parametrize("report", [peers.sector_leaders, explore.market_cap_bubbles])
def test_latest_period_filter_is_pushed_down_to_all_fact_scans(
    large, plan_of, sample_dir, report
):
    plan = plan_of(report(large, sample_dir))
    pushed_filters = re.findall(r"fact_\w+\.parquet\]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) == 3
    assert all(
        re.search(r"(EqualTo|In)\(year_id", filters) for filters in pushed_filters
    )


def test_top_n_per_sector_applies_partial_limit_before_shuffle(
    large, plan_of, sample_dir
):
    assert "row_number(), 10, Partial" in plan_of(
        peers.sector_leaders(large, sample_dir)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(
    large, plan_of, sample_dir
):
    raw_df = Delivery(large, sample_dir).read(RAW_PROFIT_LOSS)
    assert "partial_max_by" in plan_of(get_latest_statements(raw_df, RAW_PROFIT_LOSS))


def test_statement_shuffle_excludes_raw_amount_strings(large, plan_of, sample_dir):
    raw_df = Delivery(large, sample_dir).read(RAW_PROFIT_LOSS)

    def get_shuffled_columns(*amount_cols: str) -> list[str]:
        plan = plan_of(get_latest_statements(raw_df, RAW_PROFIT_LOSS, amount_cols))
        return re.findall(
            r"(\w+)#", re.search(r"partial_max_by\(struct\((.*?)\)", plan)[1]
        )

    assert get_shuffled_columns() == ["row_no", *RAW_PROFIT_LOSS.amounts.values()]
    assert get_shuffled_columns("revenue") == ["row_no", "revenue"]


def test_company_histories_reuse_company_join_shuffle(large, plan_of, sample_dir):
    for report in (scoring_features, company_revenue_forecasts):
        assert (
            extract_shuffle_keys(plan_of(report(large, sample_dir))).count("company_id")
            == 2
        )


def test_fact_tables_are_shuffled_only_once(large, plan_of, sample_dir):
    assert (
        extract_shuffle_keys(plan_of(scoring_features(large, sample_dir)))
        == ["company_id"] * 2
    )


def test_shuffle_width_is_bounded_by_widest_fact_table(large, plan_of, sample_dir):
    plan = plan_of(scoring_features(large, sample_dir))
    column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert max(map(int, column_counts)) == len(["_fact", *FACT_KEY, *MARKET_FEATURES])


def test_period_dimension_is_broadcast_only_below_size_threshold(
    large, plan_of, sample_dir, monkeypatch
):
    assert "year_id" not in extract_shuffle_keys(
        plan_of(compute_market_trend(large, sample_dir))
    )
    monkeypatch.setattr("tallyhouse.sources.warehouse.SMALL_DIMENSION_BYTES", 100)
    assert "Broadcast" not in plan_of(compute_market_trend(large, sample_dir))


def test_small_batch_matches_stored_rows_without_shuffle(large, plan_of, sample_dir):
    batch_df = large.range(3).selectExpr("id AS company_id", "id AS year_id")
    assert (
        extract_shuffle_keys(
            plan_of(Warehouse(large, sample_dir).matching(PROFIT_LOSS, batch_df))
        )
        == []
    )


def test_batch_key_ranges_are_pushed_down_to_scan(large, plan_of, sample_dir):
    batch_df = large.range(70, 73).selectExpr("id AS company_id", "id AS year_id")
    plan = plan_of(Warehouse(large, sample_dir).matching(PROFIT_LOSS, batch_df))
    assert "GreaterThanOrEqual(year_id,70), LessThanOrEqual(year_id,72)" in plan


def test_measure_scans_only_required_fact_table_and_columns(large, plan_of, sample_dir):
    plan = plan_of(
        compute_measures_in_context(large, sample_dir, ["total_borrowings"], ["sector"])
    )
    assert set(re.findall(r"fact_\w+", plan)) == {"fact_balance_sheet"}
    assert (
        "ReadSchema: struct<company_id:bigint,year_id:bigint,borrowings:decimal(18,2)>"
        in plan
    )
