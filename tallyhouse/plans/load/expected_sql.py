"""DuckDB SQL for the expected load results in tests. New dimension rows have null ids."""

from tallyhouse.functions.expected_sql import (
    DEBT_TO_EQUITY,
    EQUITY,
    MARGIN,
    amount,
    fiscal_year,
    label,
    period,
    symbol,
    text,
    trailing_year,
    union,
)
from tallyhouse.plans.clean.expected_sql import STATEMENT_CELLS, STATIC_METRICS
from tallyhouse.schemas import (
    RAW_BALANCE_SHEET,
    RAW_CASH_FLOW,
    RAW_PROFIT_LOSS,
    STAR_TABLES,
    RawTable,
)

_NAMED_COMPANIES = f"""
SELECT * FROM (
    SELECT row_no, {symbol("id")} AS symbol, {text("company_name")} AS company_name,
           {text("sector")} AS sector_name, {text("industry")} AS industry
    FROM raw_companies
) WHERE symbol IS NOT NULL AND company_name IS NOT NULL
"""
_KNOWN_SYMBOLS = (
    f"SELECT symbol FROM dim_company UNION SELECT symbol FROM ({_NAMED_COMPANIES})"
)
_STATEMENT_KEYS = f"""
SELECT source_table, row_no, {symbol("company_id")} AS symbol, {period("year")} AS period_name,
       {fiscal_year(period("year"))} AS fiscal_year
FROM ({STATEMENT_CELLS})
"""
_KEYS_WITH_FISCAL_YEAR = (
    f"SELECT * FROM ({_STATEMENT_KEYS}) WHERE fiscal_year IS NOT NULL"
)
_NATURAL_KEY = "symbol, fiscal_year, period_name"


def typed_statement_sql(raw_table: RawTable) -> str:
    amounts = ", ".join(
        f"{amount(raw_column)} AS {name}"
        for raw_column, name in raw_table.amounts.items()
    )
    return f"""
    SELECT row_no, {symbol("company_id")} AS symbol, {period("year")} AS period_name,
           {fiscal_year(period("year"))} AS fiscal_year, {amounts}
    FROM {raw_table.name}
    """


def _latest_per_key_sql(source_sql: str, key: str = "symbol, period_name") -> str:
    return f"""
    SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no DESC) = 1
    """


def _loadable_rows_sql(raw_table: RawTable) -> str:
    return f"""
    SELECT t.* REPLACE (coalesce(fiscal_year, stored_year) AS fiscal_year)
    FROM ({typed_statement_sql(raw_table)}) t
    LEFT JOIN (SELECT period_name, arg_min(fiscal_year, year_id) AS stored_year
               FROM dim_year GROUP BY period_name) USING (period_name)
    WHERE symbol IN ({_KNOWN_SYMBOLS}) AND coalesce(fiscal_year, stored_year) IS NOT NULL
    """


def _stored_fact_sql(fact: str) -> str:
    return f"SELECT * FROM {fact} JOIN dim_company USING (company_id) JOIN dim_year USING (year_id)"


def _upsert_sql(fact: str, incoming_sql: str, columns: str) -> str:
    return f"""
    WITH stored AS ({_stored_fact_sql(fact)}), incoming AS ({incoming_sql})
    SELECT {_NATURAL_KEY}, {columns}, 'kept' AS load_action
    FROM stored ANTI JOIN incoming USING ({_NATURAL_KEY})
    UNION ALL BY NAME
    SELECT incoming.*, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS load_action
    FROM incoming LEFT JOIN stored USING ({_NATURAL_KEY})
    """


def _fact_load_sql(raw_table: RawTable, metrics_sql: str) -> str:
    zero_filled_amounts = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in raw_table.stored_amounts
    )
    incoming_sql = f"SELECT {_NATURAL_KEY}, {zero_filled_amounts} FROM ({_latest_per_key_sql(_loadable_rows_sql(raw_table))})"
    merged_sql = _upsert_sql(
        raw_table.fact.name, incoming_sql, ", ".join(raw_table.stored_amounts)
    )
    return f"SELECT * EXCLUDE (load_action), {metrics_sql}, load_action FROM ({merged_sql})"


def _load_summary_sql(
    table: str, source_relation: str, loadable_sql: str, existing_sql: str, key: str
) -> str:
    return f"""
    WITH sent AS (SELECT {key}, count(*) AS copies FROM ({loadable_sql}) GROUP BY ALL)
    SELECT '{table}' AS table_name, rows_read, rows_read - usable AS rows_dropped,
           usable - distinct_keys AS rows_duplicate, fresh AS rows_inserted,
           distinct_keys - fresh AS rows_updated, stored_rows + fresh AS rows_after
    FROM (SELECT (SELECT count(*) FROM {source_relation}) AS rows_read,
                 (SELECT coalesce(sum(copies), 0)::BIGINT FROM sent) AS usable,
                 (SELECT count(*) FROM sent) AS distinct_keys,
                 (SELECT count(*) FROM sent ANTI JOIN ({existing_sql}) USING ({key})) AS fresh,
                 (SELECT count(*) FROM {table}) AS stored_rows)
    """


def _partial_upsert_sql(raw_table: RawTable, columns: str) -> str:
    return f"""
    SELECT {_NATURAL_KEY}, {columns}
    FROM ({_stored_fact_sql(raw_table.fact.name)}) s
    FULL JOIN (
        SELECT * FROM ({_latest_per_key_sql(typed_statement_sql(raw_table))})
        SEMI JOIN dim_year USING (fiscal_year, period_name) WHERE symbol IN ({_KNOWN_SYMBOLS})
    ) d USING ({_NATURAL_KEY})
    """


def _overwrite_column_sql(name: str) -> str:
    return f"CASE WHEN d.row_no IS NULL THEN s.{name} ELSE d.{name} END AS {name}"


MERGED_COMPANIES = f"""
WITH incoming AS ({_latest_per_key_sql(_NAMED_COMPANIES, "symbol")})
SELECT symbol, company_id, company_name, sector_name, industry, listing_date, 'kept' AS load_action
FROM dim_company ANTI JOIN incoming USING (symbol)
UNION ALL
SELECT symbol, company_id, i.company_name, i.sector_name, i.industry, NULL,
       CASE WHEN company_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM incoming i LEFT JOIN dim_company USING (symbol)
"""

REFRESHED_COMPANIES = f"""
WITH incoming AS (
    SELECT symbol, arg_max(company_name, row_no) AS company_name,
           arg_max(coalesce(sector_name, 'Unknown'), row_no) AS sector_name,
           arg_min(coalesce(industry, 'Unknown'), row_no) AS industry
    FROM ({_NAMED_COMPANIES}) GROUP BY symbol
)
SELECT symbol, company_id, company_name, sector_name, industry, listing_date, 'kept' AS load_action
FROM dim_company ANTI JOIN incoming USING (symbol)
UNION ALL
SELECT symbol, company_id, i.company_name, i.sector_name, s.industry, listing_date, 'updated'
FROM incoming i JOIN dim_company s USING (symbol)
UNION ALL
SELECT symbol, NULL, company_name, sector_name, industry, NULL, 'inserted'
FROM incoming ANTI JOIN dim_company USING (symbol)
"""

MERGED_PERIODS = f"""
SELECT fiscal_year, period_name, year_id,
       CASE WHEN sent THEN fiscal_year ELSE sort_order END AS sort_order,
       CASE WHEN year_id IS NULL THEN 'inserted' WHEN sent THEN 'updated' ELSE 'kept' END
           AS load_action
FROM dim_year
FULL JOIN (SELECT DISTINCT fiscal_year, period_name, true AS sent FROM ({_KEYS_WITH_FISCAL_YEAR}))
USING (fiscal_year, period_name)
"""

MAPPED_KEYS = f"""
SELECT source_table, row_no, company_id, coalesce(y.year_id, oldest) AS year_id,
       CASE WHEN y.year_id IS NOT NULL THEN 'pair' WHEN oldest IS NOT NULL THEN 'name'
            ELSE 'none' END AS period_match,
       company_id IS NOT NULL AND coalesce(y.year_id, oldest) IS NOT NULL AS is_mapped
FROM ({_STATEMENT_KEYS})
LEFT JOIN dim_company USING (symbol)
LEFT JOIN dim_year y USING (fiscal_year, period_name)
LEFT JOIN (SELECT period_name, min(year_id) AS oldest FROM dim_year GROUP BY 1) USING (period_name)
"""

MERGED_PROFIT_LOSS = _fact_load_sql(
    RAW_PROFIT_LOSS,
    f"""CASE WHEN revenue = 0 THEN 0 ELSE {MARGIN} END AS net_profit_margin_pct,
    CASE WHEN revenue = 0 THEN 0 ELSE 100 * expenses::DOUBLE / revenue END AS expense_ratio_pct""",
)
MERGED_BALANCE_SHEET = _fact_load_sql(
    RAW_BALANCE_SHEET,
    f"CASE WHEN {EQUITY} = 0 THEN 0 ELSE {DEBT_TO_EQUITY} END AS debt_to_equity",
)
MERGED_CASH_FLOW = _fact_load_sql(
    RAW_CASH_FLOW,
    "(operating_cash_flow::DECIMAL(19, 2) + investing_cash_flow)::DECIMAL(19, 2) AS free_cash_flow",
)

# Round interest coverage using integer arithmetic, because DuckDB divides decimals as doubles.
MERGED_ANALYSIS = _upsert_sql(
    "fact_analysis",
    f"""
    SELECT {_NATURAL_KEY}, face_value, book_value, roce_pct, roe_pct,
           CASE WHEN interest = 0 THEN operating_profit
                ELSE TRY_CAST((sign(a) * sign(b) * ((200 * abs(a) + abs(b)) // (2 * abs(b))))
                              ::DECIMAL(30, 0) * 0.01 AS DECIMAL(18, 2)) END AS interest_coverage
    FROM (SELECT *, (operating_profit::DECIMAL(22, 2) * 100)::HUGEINT AS a,
                 nullif(interest::DECIMAL(22, 2) * 100, 0)::HUGEINT AS b
          FROM ({_latest_per_key_sql(_loadable_rows_sql(RAW_PROFIT_LOSS))}))
    LEFT JOIN ({STATIC_METRICS}) USING (symbol)
    """,
    "interest_coverage, face_value, book_value, roce_pct, roe_pct, market_cap, current_price,"
    " high_low, stock_pe, dividend_yield",
)

LOAD_SUMMARY = union(
    [
        _load_summary_sql(
            "dim_company",
            "raw_companies",
            _NAMED_COMPANIES,
            "FROM dim_company",
            "symbol",
        ),
        _load_summary_sql(
            "dim_year",
            f"({STATEMENT_CELLS})",
            _KEYS_WITH_FISCAL_YEAR,
            "FROM dim_year",
            "fiscal_year, period_name",
        ),
        *(
            _load_summary_sql(
                fact,
                raw_table.name,
                _loadable_rows_sql(raw_table),
                _stored_fact_sql(fact),
                _NATURAL_KEY,
            )
            for fact, raw_table in [
                ("fact_profit_loss", RAW_PROFIT_LOSS),
                ("fact_balance_sheet", RAW_BALANCE_SHEET),
                ("fact_cash_flow", RAW_CASH_FLOW),
                ("fact_analysis", RAW_PROFIT_LOSS),
            ]
        ),
    ]
)

_PRESERVED_CWIP = "CASE WHEN s.id IS NULL THEN d.cwip ELSE s.cwip END AS cwip"
PARTIALLY_MERGED_FACTS = f"""
SELECT {_NATURAL_KEY}, listing_date, revenue, dividend_payout_pct, borrowings, cwip, net_cash_flow
FROM ({_partial_upsert_sql(RAW_PROFIT_LOSS, _overwrite_column_sql("revenue") + ", s.dividend_payout_pct")})
FULL JOIN ({_partial_upsert_sql(RAW_BALANCE_SHEET, _overwrite_column_sql("borrowings") + ", " + _PRESERVED_CWIP)})
    USING ({_NATURAL_KEY})
FULL JOIN ({_partial_upsert_sql(RAW_CASH_FLOW, _overwrite_column_sql("net_cash_flow"))}) USING ({_NATURAL_KEY})
LEFT JOIN dim_company USING (symbol)
"""

RELOADED_FACTS = union(
    f"""
    SELECT * FROM (
        SELECT '{raw_table.fact.name}' AS table_name, {symbol("company_id")} AS symbol,
               {trailing_year(label("year"))} AS fiscal_year, {label("year")} AS period_name,
               row_no, {amount(primary_metric)} AS headline_amount
        FROM {raw_table.name}
    ) WHERE fiscal_year IS NOT NULL AND symbol IN ({_KNOWN_SYMBOLS})
    QUALIFY row_number() OVER (PARTITION BY symbol, period_name ORDER BY row_no) = 1
    """
    for raw_table, primary_metric in [
        (RAW_PROFIT_LOSS, "sales"),
        (RAW_BALANCE_SHEET, "total_assets"),
        (RAW_CASH_FLOW, "net_cash_flow"),
    ]
)

BACKCAST_SERIES = """
WITH march AS (
    SELECT * FROM fact_profit_loss JOIN dim_year USING (year_id)
    WHERE period_name = 'Mar ' || fiscal_year
), wanted AS (
    SELECT company_id, revenue, net_profit, unnest([2022, 2023, 2024]) AS wanted_year
    FROM march WHERE fiscal_year = 2024 AND revenue > 0 AND net_profit IS NOT NULL
)
SELECT b.company_id, wanted_year AS fiscal_year,
       if(s.id IS NULL, b.revenue / pow(1.1, 2024 - wanted_year), s.revenue) AS revenue,
       if(s.id IS NULL, b.net_profit / pow(1.1, 2024 - wanted_year), s.net_profit) AS net_profit,
       s.id IS NULL AS is_backcast,
       0.7 + b.net_profit / b.revenue + 0.05 * (wanted_year - 2022) AS starter_score,
       if(5 * b.net_profit::DECIMAL(20, 2) > b.revenue, 'EXCELLENT', 'GOOD') AS starter_label
FROM wanted b LEFT JOIN march s ON s.company_id = b.company_id AND s.fiscal_year = wanted_year
"""

_EXISTING_TABLES = union(
    f"SELECT '{t.name}' AS table_name, false AS was_created, count(*) AS row_count FROM {t.name}"
    for t in STAR_TABLES
)
INITIALIZED_TABLES = f"""
SELECT * FROM ({_EXISTING_TABLES})
UNION ALL
SELECT unnest(['dim_sector', 'dim_health_label', 'fact_pros_cons', 'fact_ml_scores']), true, 0
"""
