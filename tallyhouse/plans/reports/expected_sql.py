"""DuckDB SQL that computes the expected results of the reports for tests."""

from tallyhouse.functions.expected_sql import DEBT_TO_EQUITY, MARGIN, text
from tallyhouse.plans.scoring.expected_sql import HEALTH_SCORES, INSIGHTS

_SCORES_CTE = f"WITH scores AS ({HEALTH_SCORES})"
_LATEST_YEAR_FILTER = (
    "fiscal_year = (SELECT max(fiscal_year) FROM scores WHERE fiscal_year <> 9999)"
)
_DISTINCT_INSIGHTS = f"SELECT DISTINCT company_id, point_type, point FROM ({INSIGHTS})"


def sector_metrics_sql(relation: str) -> str:
    return f"""
    SELECT sector_name, avg(revenue) AS avg_revenue,
           sum(net_profit)::DECIMAL(28, 2) AS total_profit, avg({MARGIN}) AS avg_margin_pct,
           count(DISTINCT company_id) AS company_count
    FROM {relation} LEFT JOIN dim_company USING (company_id) GROUP BY sector_name
    """


def _latest_per_company_sql(relation: str, columns: str) -> str:
    return f"""(
    SELECT company_id, {columns} FROM {relation} WHERE fiscal_year <> 9999
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year DESC, year_id) = 1
    )"""


SECTOR_SUMMARY = f"""
SELECT *, row_number() OVER (ORDER BY total_profit DESC NULLS LAST, sector_name NULLS LAST)::INTEGER
           AS list_position
FROM ({sector_metrics_sql("fact_profit_loss")})
"""

SECTOR_COUNTS = f"""
SELECT sector_name, count(company_id) AS company_count,
       (SELECT count(*) FROM dim_company) AS total_companies
FROM (SELECT sector_name FROM dim_company UNION SELECT {text("sector")} FROM raw_companies)
LEFT JOIN dim_company USING (sector_name)
WHERE sector_name IS NOT NULL GROUP BY sector_name
"""

LATEST_YEAR_LEADERS = f"""{_SCORES_CTE}
SELECT row_number() OVER (ORDER BY probability_score DESC, symbol, year_id)::INTEGER
           AS list_position,
       symbol, company_name, fiscal_year, year_id, probability_score, health_label
FROM scores JOIN dim_company USING (company_id, symbol)
WHERE {_LATEST_YEAR_FILTER} QUALIFY list_position <= 10
"""

HEALTH_DISTRIBUTION = f"""{_SCORES_CTE}
SELECT health_label,
       list_position(['EXCELLENT', 'GOOD', 'AVERAGE', 'WEAK'], health_label) AS health_id,
       fiscal_year, count(*) AS score_count
FROM scores WHERE {_LATEST_YEAR_FILTER} GROUP BY health_label, fiscal_year
"""

TOP_AVERAGE_SCORES = f"""{_SCORES_CTE}
SELECT row_number() OVER (ORDER BY round(avg(probability_score), 12) DESC, symbol)::INTEGER
           AS list_position,
       symbol, company_name, avg(probability_score) AS average_score, count(*) AS score_count
FROM scores JOIN dim_company USING (company_id, symbol)
GROUP BY symbol, company_name QUALIFY list_position <= 10
"""

SCORE_HISTORY = f"""{_SCORES_CTE}
SELECT symbol, year_id,
       row_number() OVER (PARTITION BY symbol ORDER BY sort_order NULLS LAST, year_id)::INTEGER
           AS series_position,
       fiscal_year, period_name, health_label, probability_score
FROM scores JOIN dim_year USING (year_id, fiscal_year)
"""

COMPANY_PAGES = f"""{_SCORES_CTE}, points AS ({_DISTINCT_INSIGHTS}),
balances AS (SELECT *, {DEBT_TO_EQUITY} AS debt_to_equity
             FROM fact_balance_sheet JOIN dim_year USING (year_id)),
markets AS (SELECT * FROM fact_analysis JOIN dim_year USING (year_id))
SELECT company_id, symbol, sector_name, probability_score, health_label, total_assets,
       debt_to_equity, roe_pct, interest_coverage,
       ARRAY(SELECT point FROM points p WHERE p.company_id = c.company_id AND point_type = 'PROS'
             ORDER BY point) AS pros,
       ARRAY(SELECT point FROM points p WHERE p.company_id = c.company_id AND point_type = 'CONS'
             ORDER BY point) AS cons,
       list_filter(min(symbol, 6) OVER (PARTITION BY sector_name), lambda s: s <> symbol)[:5]
           AS peers
FROM dim_company c
LEFT JOIN {_latest_per_company_sql("scores", "probability_score, health_label")} USING (company_id)
LEFT JOIN {_latest_per_company_sql("balances", "total_assets, debt_to_equity")} USING (company_id)
LEFT JOIN {_latest_per_company_sql("markets", "roe_pct, interest_coverage")} USING (company_id)
"""

CHART_SERIES = """
SELECT company_id, symbol, coalesce(period_names, []) AS period_names,
       coalesce(revenues, []) AS revenues, coalesce(profits, []) AS profits
FROM dim_company LEFT JOIN (
    SELECT company_id, list(period_name ORDER BY fiscal_year, year_id) AS period_names,
           list(coalesce(revenue, 0)::DOUBLE ORDER BY fiscal_year, year_id) AS revenues,
           list(coalesce(net_profit, 0)::DOUBLE ORDER BY fiscal_year, year_id) AS profits
    FROM fact_profit_loss JOIN dim_year USING (year_id) GROUP BY company_id
) USING (company_id)
"""

COMPANY_DOCUMENTS = f"""{_SCORES_CTE}
SELECT company_id, symbol, company_name, sector_name, industry, coalesce(s.entries, []) AS scores,
       coalesce(f.entries, []) AS financials, coalesce(p.entries, []) AS pros_cons
FROM dim_company
LEFT JOIN (
    SELECT company_id, list(struct_pack(fiscal_year, year_id, probability_score, health_label)
                            ORDER BY fiscal_year DESC, year_id) AS entries
    FROM scores GROUP BY company_id
) s USING (company_id)
LEFT JOIN (
    SELECT company_id, list(struct_pack(fiscal_year, year_id, revenue, net_profit)
                            ORDER BY fiscal_year DESC, year_id) AS entries
    FROM fact_profit_loss JOIN dim_year USING (year_id) GROUP BY company_id
) f USING (company_id)
LEFT JOIN (
    SELECT company_id, list(struct_pack(point_type, point) ORDER BY point_type, point) AS entries
    FROM ({_DISTINCT_INSIGHTS}) GROUP BY company_id
) p USING (company_id)
"""

SCORE_LISTING = f"""{_SCORES_CTE}
SELECT company_id, symbol, fiscal_year, year_id, probability_score, health_label,
       row_number() OVER (ORDER BY symbol, fiscal_year, year_id) AS list_position,
       (list_position + 19) // 20 AS page_no, count(*) OVER () AS match_count
FROM scores
"""

SECTOR_LISTING = """
SELECT row_number() OVER (ORDER BY sector_name) AS sector_id, sector_name,
       count(*) AS company_count, sector_id AS list_position, (sector_id + 19) // 20 AS page_no,
       count(*) OVER () AS match_count
FROM dim_company WHERE sector_name IS NOT NULL GROUP BY sector_name
"""

COMPANY_DIRECTORY = """
SELECT *, row_number() OVER (ORDER BY symbol) AS list_position,
       (list_position + 19) // 20 AS page_no, count(*) OVER () AS match_count
FROM dim_company
"""

SAVED_COMPANY_SEARCH = f"""{COMPANY_DIRECTORY}
WHERE contains(lower(symbol), 'to') OR contains(lower(company_name), 'to')
"""

SAVED_FINANCIALS_LISTING = """
SELECT id, company_id, symbol, sector_name, period_name, revenue, expenses, operating_profit,
       net_profit, eps, row_number() OVER (ORDER BY id) AS list_position,
       (list_position + 19) // 20 AS page_no
FROM fact_profit_loss JOIN dim_year USING (year_id) LEFT JOIN dim_company USING (company_id)
WHERE fiscal_year = 2023
"""
