"""DuckDB SQL for the expected final output of the streaming jobs, used in tests."""

from tallyhouse.functions.expected_sql import MARGIN
from tallyhouse.plans.load.expected_sql import MAPPED_KEYS, typed_statement_sql
from tallyhouse.plans.reports.expected_sql import sector_metrics_sql
from tallyhouse.schemas import RAW_PROFIT_LOSS

_VALID_QUOTES = """(
    SELECT DISTINCT * FROM quotes
    WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL AND price <> 0 AND NOT isnan(price)
)"""

STREAMED_PROFIT_LOSS = f"""
WITH winners AS (
    SELECT company_id, year_id, coalesce(revenue, 0) AS revenue, coalesce(expenses, 0) AS expenses,
           coalesce(operating_profit, 0) AS operating_profit, coalesce(net_profit, 0) AS net_profit,
           coalesce(eps, 0) AS eps, coalesce(dividend_payout_pct, 0) AS dividend_payout_pct,
           row_no AS source_row_no
    FROM ({typed_statement_sql(RAW_PROFIT_LOSS)}) JOIN ({MAPPED_KEYS}) USING (row_no)
    WHERE source_table = 'raw_profit_loss' AND is_mapped
    QUALIFY row_number() OVER (PARTITION BY company_id, year_id ORDER BY row_no DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM fact_profit_loss ANTI JOIN winners USING (company_id, year_id)
"""

STREAMED_SECTOR_REPORT = sector_metrics_sql(f"({STREAMED_PROFIT_LOSS})")

INCOMING_MARGINS = f"""
SELECT row_no, coalesce({MARGIN}, 0) AS margin_pct FROM ({typed_statement_sql(RAW_PROFIT_LOSS)})
"""

LATEST_QUOTES = f"""
SELECT symbol, quote_id, quoted_at, price, coalesce(day_change, 0) AS day_change,
       coalesce(day_change_pct, 0) AS day_change_pct, market_cap, 'INR' AS currency
FROM {_VALID_QUOTES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

QUOTE_SNAPSHOTS = f"""
SELECT symbol, interval_start, count(*) AS quote_count, max(quoted_at) AS quoted_at,
       last(price ORDER BY quoted_at, quote_id) AS price
FROM (SELECT *, time_bucket(INTERVAL 300 SECOND, quoted_at) AS interval_start FROM {_VALID_QUOTES})
GROUP BY symbol, interval_start
"""

QUOTE_BOARD = f"""
WITH fresh AS (
    SELECT * FROM ({LATEST_QUOTES})
    QUALIFY quoted_at >= max(quoted_at) OVER () - INTERVAL 300 SECOND
), board AS (
    SELECT symbol, symbol IN ('^ALPHA', '^OMEGA') AS is_index
    FROM (SELECT symbol FROM dim_company UNION SELECT unnest(['^ALPHA', '^OMEGA']))
)
SELECT symbol, quoted_at, price, day_change, day_change_pct, market_cap, currency,
       false AS is_fallback
FROM board JOIN fresh USING (symbol)
UNION ALL
SELECT symbol, NULL, CASE symbol WHEN '^ALPHA' THEN 24500 WHEN '^OMEGA' THEN 80000 ELSE 0 END,
       if(is_index, 120.5, 0), if(is_index, 0.52, 0), if(is_index, NULL, 0), 'INR', true
FROM board ANTI JOIN fresh USING (symbol)
"""

COMPANY_MARKET_PAGES = f"""
SELECT company_id, symbol, company_name, board.* EXCLUDE (symbol), coalesce(entries, []) AS analysis
FROM dim_company JOIN ({QUOTE_BOARD}) board USING (symbol)
LEFT JOIN (
    SELECT company_id,
           list(struct_pack(fiscal_year, period_name, roe_pct, roce_pct, stock_pe, market_cap,
                            dividend_yield) ORDER BY fiscal_year, year_id) AS entries
    FROM fact_analysis JOIN dim_year USING (year_id) GROUP BY company_id
) USING (company_id)
"""
