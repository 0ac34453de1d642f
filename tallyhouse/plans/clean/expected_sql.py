"""DuckDB reference queries that compute the cleaning jobs' expected output for the tests."""

from tallyhouse.functions.expected_sql import (
    amount,
    fiscal_year,
    label,
    period,
    symbol,
    text,
    trailing_year,
    union,
)
from tallyhouse.schemas import RAW_STATEMENTS


def _single_line_sql(expr: str) -> str:
    return text(rf"regexp_replace({expr}, '[\t\r\n]', '', 'g')")


def _amount_or_zero_sql(expr: str) -> str:
    return f"coalesce({amount(expr)}, 0)::DECIMAL(22, 2)"


STATEMENT_CELLS = union(
    f"SELECT '{raw.name}' AS source_table, row_no, company_id, year FROM {raw.name}"
    for raw in RAW_STATEMENTS
)
_RAW_AMOUNT_CELLS = union(
    f"SELECT '{raw.name}' AS source_table, row_no, '{name}' AS column_name, {name} AS cell"
    f" FROM {raw.name}"
    for raw in RAW_STATEMENTS
    for name in raw.amounts
)

AMOUNT_CELLS = f"""
SELECT source_table, row_no, column_name, {amount("cell")} AS amount,
       coalesce({amount("replace(cell, '₹', '')")}, 0) AS currency_amount
FROM ({_RAW_AMOUNT_CELLS})
"""

PERIOD_LABELS = f"""
SELECT raw_label, row_count, {period("raw_label")} AS period_name,
       {fiscal_year("period_name")} AS fiscal_year,
       {trailing_year(label("raw_label"))} AS trailing_year,
       coalesce(period_name = 'TTM', false) AS is_ttm
FROM (SELECT year AS raw_label, count(*) AS row_count FROM ({STATEMENT_CELLS}) GROUP BY year)
WHERE raw_label IS NOT NULL
"""

CLEAN_COMPANY_TEXT = f"""
SELECT row_no, upper({_single_line_sql("id")}) AS symbol,
       {_single_line_sql("company_name")} AS company_name,
       coalesce({_single_line_sql("sector")}, 'Unknown') AS sector,
       coalesce({_single_line_sql("industry")}, 'Unknown') AS industry
FROM raw_companies WHERE symbol IS NOT NULL
"""

SECTOR_DIMENSION = f"""
SELECT sector_name, row_number() OVER (ORDER BY sector_name) AS sector_id
FROM (SELECT DISTINCT coalesce({text("sector")}, 'Unknown') AS sector_name FROM raw_companies)
"""

STATIC_METRICS = f"""
SELECT {symbol("id")} AS symbol, {amount("face_value")} AS face_value,
       {amount("book_value")} AS book_value, {amount("roce_percentage")} AS roce_pct,
       {amount("roe_percentage")} AS roe_pct
FROM raw_companies WHERE {symbol("id")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {symbol("id")} ORDER BY row_no DESC) = 1
"""

COMPANY_SNAPSHOT = f"""
WITH latest AS (
    SELECT {symbol("company_id")} AS symbol, {period("year")} AS period_name,
           {fiscal_year("period_name")} AS fiscal_year
    FROM raw_profit_loss
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fiscal_year DESC NULLS LAST, row_no) = 1
)
SELECT symbol, fiscal_year, period_name, face_value, book_value, roce_pct, roe_pct,
       NULL::DECIMAL(18, 2) AS market_cap, NULL::DECIMAL(18, 2) AS current_price,
       NULL::DECIMAL(18, 2) AS stock_pe, NULL::DECIMAL(18, 2) AS dividend_yield,
       NULL::DECIMAL(18, 2) AS interest_coverage
FROM ({STATIC_METRICS}) LEFT JOIN latest USING (symbol)
"""

CLEAN_STATEMENTS = f"""
SELECT source_table, row_no, {symbol("company_id")} AS symbol, {label("year")} AS period_name,
       {trailing_year("period_name")} AS fiscal_year, net_profit_margin_pct, expense_ratio_pct,
       interest_coverage, debt_to_equity, free_cash_flow::DECIMAL(19, 2) AS free_cash_flow
FROM (
    SELECT 'raw_profit_loss' AS source_table, row_no, company_id, year,
           100 * {_amount_or_zero_sql("net_profit")} / nullif({_amount_or_zero_sql("sales")}, 0) AS net_profit_margin_pct,
           100 * {_amount_or_zero_sql("expenses")} / nullif({_amount_or_zero_sql("sales")}, 0) AS expense_ratio_pct,
           {_amount_or_zero_sql("operating_profit")} / nullif({_amount_or_zero_sql("interest")}, 0) AS interest_coverage
    FROM raw_profit_loss
    UNION ALL BY NAME
    SELECT 'raw_balance_sheet' AS source_table, row_no, company_id, year,
           {_amount_or_zero_sql("borrowings")}
           / nullif({_amount_or_zero_sql("equity_capital")} + {_amount_or_zero_sql("reserves")}, 0) AS debt_to_equity
    FROM raw_balance_sheet
    UNION ALL BY NAME
    SELECT 'raw_cash_flow' AS source_table, row_no, company_id, year,
           {_amount_or_zero_sql("operating_activity")} + {_amount_or_zero_sql("investing_activity")} AS free_cash_flow
    FROM raw_cash_flow
)
"""

PERIOD_DIMENSION = f"""
SELECT fiscal_year, period_name, row_number() OVER (ORDER BY fiscal_year, period_name) AS year_id,
       year_id::INTEGER AS sort_order
FROM (SELECT DISTINCT fiscal_year, period_name FROM ({CLEAN_STATEMENTS}))
WHERE fiscal_year IS NOT NULL
"""
