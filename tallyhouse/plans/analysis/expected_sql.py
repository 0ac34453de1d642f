"""DuckDB reference queries that give the expected analysis results in tests."""

from tallyhouse.functions.expected_sql import DEBT_TO_EQUITY, MARGIN, union
from tallyhouse.plans.analysis.explore import CORRELATION_COLUMNS, NUMERIC_COLUMNS
from tallyhouse.plans.analysis.peers import COMPARISON_METRICS, RADAR_AXES

COMPANY_PERIODS = f"""
SELECT *, {MARGIN} AS net_profit_margin_pct, {DEBT_TO_EQUITY} AS debt_to_equity
FROM fact_profit_loss
JOIN fact_balance_sheet USING (company_id, year_id)
JOIN fact_analysis USING (company_id, year_id)
JOIN dim_company USING (company_id)
WHERE sector_name IS NOT NULL
"""

LATEST_PROFILES = f"""
SELECT * FROM ({COMPANY_PERIODS})
WHERE year_id = (SELECT max(year_id) FROM fact_profit_loss JOIN dim_year USING (year_id)
                 WHERE fiscal_year <> 9999)
"""

MASTER_VIEW = f"""
SELECT company_id, year_id, symbol, company_name, sector_name, fiscal_year, revenue, net_profit,
       net_profit_margin_pct, total_assets, debt_to_equity, market_cap, stock_pe
FROM ({COMPANY_PERIODS}) JOIN dim_year USING (year_id)
"""

_WITH_MASTER = f"WITH master AS ({MASTER_VIEW})"
_LATEST_YEAR = (
    "fiscal_year = (SELECT max(fiscal_year) FROM master WHERE fiscal_year <> 9999)"
)

COLUMN_PROFILE = _WITH_MASTER + union(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, count(*) - count(x) AS null_count,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM master)
    """ for name in NUMERIC_COLUMNS)

CORRELATIONS = _WITH_MASTER + union(f"""
    SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS pair_count,
           CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END
               AS correlation
    FROM master WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

SECTOR_EXPORT = f"""{_WITH_MASTER}
SELECT sector_name, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS total_revenue,
       coalesce(sum(net_profit), 0)::DECIMAL(28, 2) AS total_net_profit,
       coalesce(sum(market_cap), 0)::DECIMAL(28, 2) AS total_market_cap,
       avg(net_profit_margin_pct) AS avg_margin_pct,
       row_number() OVER (ORDER BY avg_margin_pct NULLS LAST, sector_name)::INTEGER
           AS margin_position
FROM master GROUP BY sector_name
"""

TOP_REVENUES = f"""{_WITH_MASTER}
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, symbol, year_id)::INTEGER
           AS list_position,
       symbol, company_name, fiscal_year, year_id, revenue
FROM master WHERE {_LATEST_YEAR} QUALIFY list_position <= 10
"""

MARKET_CAP_BUBBLES = f"""{_WITH_MASTER}
SELECT company_id, year_id, fiscal_year, company_name, sector_name, market_cap, net_profit,
       total_assets
FROM master WHERE {_LATEST_YEAR} AND market_cap > 0 AND net_profit > 0
"""


def _unpivot_metrics_sql(metrics: list[str]) -> str:
    return f"WITH peers AS ({LATEST_PROFILES})" + union(
        f"SELECT company_id, '{name}' AS metric, sector_name, {name}::DOUBLE AS x FROM peers"
        for name in metrics
    )


PEER_COMPARISON = f"""
SELECT company_id, metric, sector_name, x AS metric_value, count(*) OVER peers AS peer_count,
       avg(x) OVER peers AS sector_avg,
       if(x IS NULL, NULL, rank() OVER best_first + (count(*) OVER ties - 1) // 2) AS peer_rank,
       if(x IS NULL, 0, 100 * (rank() OVER ascending - 1) / count(*) OVER peers) AS pct_below
FROM ({_unpivot_metrics_sql(COMPARISON_METRICS)})
WINDOW peers AS (PARTITION BY sector_name, metric), ties AS (PARTITION BY sector_name, metric, x),
       ascending AS (peers ORDER BY x NULLS LAST),
       best_first AS (peers ORDER BY if(metric IN ('debt_to_equity', 'stock_pe'), x, -x) NULLS LAST)
"""

PEER_RADAR = f"""
SELECT company_id, metric, sector_name,
       if(low = high, 0.5, (x - low) / (high - low)) AS company_scaled,
       if(low = high, 0.5, (mean - low) / (high - low)) AS sector_avg_scaled
FROM (SELECT *, min(x) OVER peers AS low, max(x) OVER peers AS high, avg(x) OVER peers AS mean
      FROM ({_unpivot_metrics_sql(RADAR_AXES)}) WINDOW peers AS (PARTITION BY sector_name, metric))
"""

SECTOR_LEADERS = f"""
SELECT sector_name,
       row_number() OVER (PARTITION BY sector_name ORDER BY market_cap DESC NULLS LAST, symbol)
           ::INTEGER AS list_position,
       symbol, company_name, market_cap, roce_pct, net_profit_margin_pct
FROM ({LATEST_PROFILES}) QUALIFY list_position <= 10
"""
