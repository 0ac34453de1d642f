"""DuckDB SQL that computes the expected results of the data quality checks for tests."""

from tallyhouse.functions.expected_sql import (
    amount,
    fiscal_year,
    period,
    symbol,
    text,
    union,
)
from tallyhouse.plans.clean.expected_sql import STATEMENT_CELLS
from tallyhouse.plans.load.expected_sql import (
    MERGED_BALANCE_SHEET,
    MERGED_CASH_FLOW,
    MERGED_PROFIT_LOSS,
)
from tallyhouse.schemas import FACTS, RAW_TABLES, STAR_TABLES, RawTable


def _is_unparseable_sql(table: RawTable, column: str) -> str:
    if column == "year":
        return f"{fiscal_year(period(column))} IS NULL AND {period(column)} <> 'TTM'"
    return f"{amount(column)} IS NULL" if column in table.amounts else "false"


def _identity_violations_sql(
    key_columns: str, profit_loss: str, balance_sheet: str, cash_flow: str
) -> str:
    return f"""
    SELECT * REPLACE (implied::DECIMAL(28, 2) AS implied) FROM (
        SELECT 'fact_profit_loss' AS table_name, {key_columns}, 'operating_profit' AS identity,
               operating_profit AS reported, revenue - expenses AS implied
        FROM {profit_loss}
        UNION ALL
        SELECT 'fact_balance_sheet', {key_columns}, unnest(['balance', 'assets', 'liabilities']),
               unnest([total_assets, total_assets, total_liabilities]),
               unnest([total_liabilities, fixed_assets + cwip + investments + other_assets,
                       equity_capital + reserves + borrowings + other_liabilities])
        FROM {balance_sheet}
        UNION ALL
        SELECT 'fact_cash_flow', {key_columns}, 'net_cash', net_cash_flow,
               operating_cash_flow + investing_cash_flow + financing_cash_flow
        FROM {cash_flow}
    ) WHERE abs(reported - implied) > 2.5
    """


ROW_COUNTS = union(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in STAR_TABLES
)

ORPHAN_FACTS = union(f"""
    SELECT * FROM (
        SELECT '{fact.name}' AS table_name, id, company_id, year_id,
               company_id NOT IN (SELECT company_id FROM dim_company) AS lacks_company,
               year_id NOT IN (SELECT year_id FROM dim_year) AS lacks_period
        FROM {fact.name}
    ) WHERE lacks_company OR lacks_period
    """ for fact in FACTS)

IDENTITY_VIOLATIONS = _identity_violations_sql(
    "company_id, year_id", "fact_profit_loss", "fact_balance_sheet", "fact_cash_flow"
)
IDENTITY_VIOLATIONS_AFTER_LOAD = _identity_violations_sql(
    "symbol, fiscal_year, period_name",
    *(
        f"({query})"
        for query in [MERGED_PROFIT_LOSS, MERGED_BALANCE_SHEET, MERGED_CASH_FLOW]
    ),
)

CELL_QUALITY = union(f"""
    SELECT '{table.name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) - count({text(column)}) AS missing_count,
           count({text(column)}) FILTER ({_is_unparseable_sql(table, column)}) AS unreadable_count
    FROM {table.name}
    """ for table in RAW_TABLES for column in table.cells)

CONSTRAINT_VIOLATIONS = f"""
WITH companies AS (
    SELECT 'raw_companies' AS source_table, row_no, {symbol("id")} AS symbol,
           {text("company_name")} AS company_name, {text("sector")} AS sector,
           {text("industry")} AS industry
    FROM raw_companies
), statements AS (
    SELECT source_table, row_no, {symbol("company_id")} AS symbol, {period("year")} AS period_name
    FROM ({STATEMENT_CELLS})
)
SELECT source_table, row_no, 'required' AS rule_name FROM companies
WHERE symbol IS NULL OR company_name IS NULL
UNION ALL
SELECT source_table, row_no, 'required' FROM statements WHERE symbol IS NULL OR period_name IS NULL
UNION ALL
SELECT source_table, row_no, 'length' FROM companies
WHERE length(symbol) > 20 OR length(sector) > 100 OR length(company_name) > 255
   OR length(industry) > 255
UNION ALL
SELECT source_table, row_no, 'length' FROM statements
WHERE length(symbol) > 20 OR length(period_name) > 20
UNION ALL
SELECT source_table, row_no, 'unique' FROM companies
WHERE symbol IS NOT NULL QUALIFY count(*) OVER (PARTITION BY symbol) > 1
UNION ALL
SELECT source_table, row_no, 'unique' FROM statements
WHERE symbol IS NOT NULL AND period_name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY source_table, symbol, period_name) > 1
UNION ALL
SELECT source_table, row_no, 'reference' FROM statements
ANTI JOIN (SELECT symbol FROM dim_company UNION SELECT symbol FROM companies) USING (symbol)
WHERE symbol IS NOT NULL
"""
