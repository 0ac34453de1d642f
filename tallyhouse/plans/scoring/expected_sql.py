"""DuckDB SQL that computes the expected results of the scoring jobs for tests."""

from tallyhouse.functions.expected_sql import DEBT_TO_EQUITY, EQUITY


def _percentile_rank_sql(feature: str) -> str:
    partition_by = "PARTITION BY sector_name, year_id"
    return f"""((rank() OVER ({partition_by} ORDER BY {feature})
        + (count(*) OVER ({partition_by}, {feature}) - 1) / 2) / count(*) OVER ({partition_by}))"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE {numerator}::DOUBLE / {denominator}::DOUBLE END"


def _winsorise_sql(feature: str) -> str:
    lower, upper = (
        f"quantile_cont({feature}, {quantile}) OVER ()" for quantile in (0.01, 0.99)
    )
    return f"""(CASE WHEN {feature} IS NULL THEN NULL WHEN {lower} = {upper} THEN 0
        ELSE (least(greatest({feature}, {lower}), {upper}) - {lower}) / ({upper} - {lower}) END)"""


FEATURES = f"""
WITH lagged AS (
    SELECT *, lag(revenue) OVER history AS last_revenue, lag(net_profit) OVER history AS last_profit
    FROM fact_profit_loss
    JOIN fact_balance_sheet USING (company_id, year_id)
    JOIN fact_cash_flow USING (company_id, year_id)
    JOIN fact_analysis USING (company_id, year_id)
    JOIN dim_company USING (company_id) JOIN dim_year USING (year_id)
    WINDOW history AS (PARTITION BY company_id ORDER BY fiscal_year, year_id)
), grown AS (
    SELECT *, coalesce(revenue::DOUBLE / nullif(last_revenue, 0)::DOUBLE - 1, 0) AS rev_growth,
           coalesce(net_profit::DOUBLE / nullif(last_profit, 0)::DOUBLE - 1, 0) AS profit_growth
    FROM lagged
)
SELECT company_id, year_id, fiscal_year, coalesce(sector_name, 'Unknown') AS sector_name,
       coalesce(net_profit::DOUBLE / nullif(revenue, 0)::DOUBLE, 0) AS net_margin,
       coalesce({DEBT_TO_EQUITY}, 0) AS debt_to_equity,
       coalesce(CASE WHEN net_profit > 0 THEN operating_cash_flow::DOUBLE / net_profit::DOUBLE END,
                0) AS cash_to_profit,
       rev_growth, profit_growth,
       coalesce(avg(CASE WHEN last_profit = 0 AND net_profit <> 0 THEN NULL ELSE profit_growth END)
                OVER (PARTITION BY company_id ORDER BY fiscal_year, year_id ROWS 1 PRECEDING), 0)
           AS trend_score_raw,
       coalesce(roe_pct, 0)::DOUBLE AS roe_pct, coalesce(roce_pct, 0)::DOUBLE AS roce_pct,
       coalesce(interest_coverage, 0)::DOUBLE AS interest_coverage,
       coalesce(dividend_yield, 0)::DOUBLE AS dividend_yield,
       coalesce(dividend_payout_pct, 0)::DOUBLE AS dividend_payout_pct
FROM grown
"""

_FEATURES_AND_PILLARS = f"""
SELECT *,
       ({_percentile_rank_sql("roe_pct")} + {_percentile_rank_sql("roce_pct")} + {_percentile_rank_sql("net_margin")}) / 3
           AS profitability_score,
       ({_percentile_rank_sql("rev_growth")} + {_percentile_rank_sql("profit_growth")}) / 2 AS growth_score,
       ({_percentile_rank_sql("interest_coverage")} + (1 - {_percentile_rank_sql("debt_to_equity")})) / 2
           AS debt_stability_score,
       {_percentile_rank_sql("cash_to_profit")} AS cash_flow_score,
       ({_percentile_rank_sql("dividend_payout_pct")} + {_percentile_rank_sql("dividend_yield")}) / 2 AS dividend_score,
       {_percentile_rank_sql("trend_score_raw")} AS trend_score
FROM ({FEATURES})
"""

PILLAR_SCORES = f"""
SELECT company_id, year_id, sector_name, profitability_score, growth_score, debt_stability_score,
       cash_flow_score, dividend_score, trend_score
FROM ({_FEATURES_AND_PILLARS})
"""

HEALTH_SCORES = f"""
WITH weighted AS (
    SELECT company_id, year_id, fiscal_year,
           0.25 * profitability_score + 0.20 * growth_score + 0.15 * debt_stability_score
           + 0.15 * cash_flow_score + 0.10 * dividend_score
           + 0.15 * least(greatest(trend_score_raw, 0), 1) AS weighted_score
    FROM ({_FEATURES_AND_PILLARS})
), stretched AS (
    SELECT *, coalesce((weighted_score - min(weighted_score) OVER ())
              / nullif(max(weighted_score) OVER () - min(weighted_score) OVER (), 0), 0) AS scaled
    FROM weighted
)
SELECT company_id, year_id, symbol, fiscal_year, weighted_score,
       round(scaled, 4)::DECIMAL(5, 4) AS probability_score,
       CASE WHEN scaled >= 0.8 THEN 'EXCELLENT' WHEN scaled >= 0.6 THEN 'GOOD'
            WHEN scaled >= 0.4 THEN 'AVERAGE' ELSE 'WEAK' END AS health_label
FROM stretched JOIN dim_company USING (company_id)
"""

INSIGHTS = f"""
SELECT company_id, year_id, made[1] AS point, made[2] AS point_type
FROM (
    SELECT company_id, year_id, unnest([
        if(roce_pct > 20, ['Strong Return on Capital (ROCE > 20%)', 'PROS'], NULL),
        if(debt_to_equity < 0.5, ['Low Debt to Equity ratio', 'PROS'], NULL),
        if(cash_to_profit > 1, ['Excellent cash conversion from profits', 'PROS'], NULL),
        if(dividend_yield > 3, ['High dividend yield (> 3%)', 'PROS'], NULL),
        if(debt_to_equity > 2, ['High Debt levels (D/E > 2)', 'CONS'], NULL),
        if(net_margin < 0.05, ['Thin net profit margins (< 5%)', 'CONS'], NULL),
        if(interest_coverage < 2, ['Weak interest coverage', 'CONS'], NULL),
        if(rev_growth < -0.1, ['Significant revenue decline (> 10%)', 'CONS'], NULL)
    ]) AS made
    FROM ({FEATURES})
) WHERE made IS NOT NULL
"""

WINSORISED_FEATURES = f"""
WITH ratios AS (
    SELECT company_id, year_id, {_safe_divide_sql("net_profit", "revenue")} AS margin,
           {_safe_divide_sql("net_profit", "total_assets")} AS asset_return,
           coalesce(revenue::DOUBLE / nullif(lag(revenue) OVER history, 0)::DOUBLE - 1, 0)
               AS growth,
           {_safe_divide_sql("borrowings", EQUITY)} AS debt,
           {_safe_divide_sql(EQUITY, "total_assets")} AS own_funds,
           {_safe_divide_sql("operating_cash_flow", "net_profit")} AS cash
    FROM fact_profit_loss
    JOIN fact_balance_sheet USING (company_id, year_id)
    JOIN fact_cash_flow USING (company_id, year_id)
    JOIN dim_company USING (company_id)
    WINDOW history AS (PARTITION BY company_id ORDER BY year_id)
)
SELECT company_id, year_id, {_winsorise_sql("margin")} AS net_margin,
       {_winsorise_sql("asset_return")} AS return_on_assets, {_winsorise_sql("growth")} AS revenue_growth,
       1 - {_winsorise_sql("debt")} AS low_debt, {_winsorise_sql("own_funds")} AS equity_ratio,
       {_winsorise_sql("cash")} AS cash_conversion
FROM ratios
"""

QUARTILE_SCORES = f"""
WITH scored AS (
    SELECT company_id, year_id, symbol,
           0.40 * (net_margin + return_on_assets) / 2 + 0.25 * revenue_growth
           + 0.15 * (low_debt + equity_ratio) / 2 + 0.20 * cash_conversion AS overall_score
    FROM ({WINSORISED_FEATURES}) JOIN dim_company USING (company_id)
)
SELECT *, CASE WHEN overall_score >= quantile_cont(overall_score, 0.75) OVER () THEN 'EXCELLENT'
               WHEN overall_score >= quantile_cont(overall_score, 0.5) OVER () THEN 'GOOD'
               WHEN overall_score >= quantile_cont(overall_score, 0.25) OVER () THEN 'AVERAGE'
               ELSE 'WEAK' END AS health_label
FROM scored
"""

TOP_QUARTILE_SCORES = f"""
SELECT row_number() OVER (ORDER BY overall_score DESC NULLS LAST, company_id, year_id)::INTEGER
           AS list_position,
       company_id, year_id, company_name, overall_score, health_label
FROM ({QUARTILE_SCORES}) JOIN dim_company USING (company_id)
QUALIFY list_position <= 15
"""
