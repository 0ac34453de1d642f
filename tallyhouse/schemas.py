"""Schemas for the warehouse tables and the raw files in a delivery."""

from collections.abc import Mapping
from dataclasses import dataclass, field

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"

# Trailing-twelve-month rows use a sentinel fiscal year that sorts after all real years.
TTM = "TTM"
TTM_YEAR = 9999
UNKNOWN = "Unknown"

FACT_KEY = ["company_id", "year_id"]
PERIOD_KEY = ["fiscal_year", "period_name"]


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition: name, key columns and the SQL type of each column.

    If set, ``part_by`` is a SQL expression over the key columns that partitions the table into
    one directory per value.
    """

    name: str
    key: list[str]
    columns: Mapping[str, str]
    part_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _amount_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, AMOUNT_TYPE)


def _fact(name: str, measures: Mapping[str, str]) -> Table:
    columns = dict.fromkeys(["id", *FACT_KEY], "bigint") | dict(measures)
    return Table(name, FACT_KEY, columns, part_by="year_id")


DIM_SECTOR = Table(
    "dim_sector", ["sector_name"], {"sector_id": "bigint", "sector_name": "string"}
)
DIM_HEALTH_LABEL = Table(
    "dim_health_label", ["health_label"], {"health_id": "int", "health_label": "string"}
)
DIM_COMPANY = Table(
    "dim_company",
    ["symbol"],
    {
        "company_id": "bigint",
        "symbol": "string",
        "company_name": "string",
        "sector_name": "string",
        "industry": "string",
        "listing_date": "date",
    },
)
DIM_YEAR = Table(
    "dim_year",
    PERIOD_KEY,
    {
        "year_id": "bigint",
        "fiscal_year": "int",
        "period_name": "string",
        "sort_order": "int",
    },
)
PROFIT_LOSS = _fact(
    "fact_profit_loss",
    _amount_columns(
        "revenue",
        "expenses",
        "operating_profit",
        "net_profit",
        "eps",
        "dividend_payout_pct",
    )
    | {"net_profit_margin_pct": "double", "expense_ratio_pct": "double"}
    # Position in the statement feed of the row's latest streamed version.
    | {"source_row_no": "bigint"},
)
BALANCE_SHEET = _fact(
    "fact_balance_sheet",
    _amount_columns(
        "equity_capital",
        "reserves",
        "borrowings",
        "other_liabilities",
        "total_liabilities",
    )
    | _amount_columns(
        "fixed_assets", "cwip", "investments", "other_assets", "total_assets"
    )
    | {"debt_to_equity": "double"},
)
CASH_FLOW = _fact(
    "fact_cash_flow",
    _amount_columns(
        "operating_cash_flow",
        "investing_cash_flow",
        "financing_cash_flow",
        "net_cash_flow",
    )
    | {"free_cash_flow": "decimal(19,2)"},
)
ANALYSIS = _fact(
    "fact_analysis",
    _amount_columns("market_cap", "current_price")
    | {"high_low": "string"}
    | _amount_columns(
        "stock_pe", "book_value", "dividend_yield", "roce_pct", "roe_pct", "face_value"
    )
    | _amount_columns("interest_coverage"),
)
PROS_CONS = Table(
    "fact_pros_cons",
    [*FACT_KEY, "point"],
    {
        "company_id": "bigint",
        "year_id": "bigint",
        "point": "string",
        "point_type": "string",
    },
)
SCORES = Table(
    "fact_ml_scores",
    FACT_KEY,
    {
        "company_id": "bigint",
        "year_id": "bigint",
        "health_id": "int",
        "probability_score": "decimal(5,4)",
        "prediction_date": "timestamp_ntz",
    },
)

FACTS = (PROFIT_LOSS, BALANCE_SHEET, CASH_FLOW, ANALYSIS)
STAR_TABLES = (DIM_COMPANY, DIM_YEAR, *FACTS)
WAREHOUSE_TABLES = (DIM_SECTOR, DIM_HEALTH_LABEL, *STAR_TABLES, PROS_CONS, SCORES)


@dataclass(frozen=True, eq=False)
class RawTable:
    """The schema of one delivery file. All data columns are strings; ``row_no`` orders the rows.

    ``amounts`` maps each amount column to its name in the target fact table, and ``required``
    lists the amount columns that default to 0 when missing from the file.
    """

    name: str
    file_stem: str
    fact: Table
    labels: list[str]
    amounts: Mapping[str, str]
    required: list[str] = field(default_factory=list)

    @property
    def cells(self) -> list[str]:
        return [*self.labels, *self.amounts]

    @property
    def stored_amounts(self) -> list[str]:
        """The warehouse names of the amount columns that exist in the target fact table."""
        return [name for name in self.amounts.values() if name in self.fact.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(["row_no bigint", *(f"{name} string" for name in self.cells)])

    def headings(self, col_name: str) -> list[str]:
        """Return the accepted header names for a column, in order of preference."""
        canonical = self.amounts.get(col_name, col_name)
        return HEADER_ALIASES.get(
            col_name, [canonical, col_name, *COLUMN_ALIASES.get(canonical, [])]
        )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


RAW_COMPANIES = RawTable(
    "raw_companies",
    "companies",
    ANALYSIS,
    ["id", "company_name", "sector", "industry"],
    _identity_mapping("face_value", "book_value")
    | {"roce_percentage": "roce_pct", "roe_percentage": "roe_pct"},
)
RAW_PROFIT_LOSS = RawTable(
    "raw_profit_loss",
    "profitandloss",
    PROFIT_LOSS,
    ["company_id", "year"],
    {"sales": "revenue"}
    | _identity_mapping("expenses", "operating_profit", "interest", "net_profit", "eps")
    | {"dividend_payout": "dividend_payout_pct"},
    required=["sales", "expenses", "net_profit"],
)
RAW_BALANCE_SHEET = RawTable(
    "raw_balance_sheet",
    "balancesheet",
    BALANCE_SHEET,
    ["company_id", "year"],
    _identity_mapping(
        "equity_capital",
        "reserves",
        "borrowings",
        "other_liabilities",
        "total_liabilities",
    )
    | _identity_mapping("fixed_assets", "cwip", "investments")
    | {"other_asset": "other_assets", "total_assets": "total_assets"},
)
RAW_CASH_FLOW = RawTable(
    "raw_cash_flow",
    "cashflow",
    CASH_FLOW,
    ["company_id", "year"],
    {
        "operating_activity": "operating_cash_flow",
        "investing_activity": "investing_cash_flow",
        "financing_activity": "financing_cash_flow",
        "net_cash_flow": "net_cash_flow",
    },
)

RAW_STATEMENTS = (RAW_PROFIT_LOSS, RAW_BALANCE_SHEET, RAW_CASH_FLOW)
RAW_TABLES = (RAW_COMPANIES, *RAW_STATEMENTS)
# Source system table names, used in both dumps and workbooks.
SOURCE_TABLES = (
    *(raw.file_stem for raw in RAW_TABLES),
    "analysis",
    "prosandcons",
    "documents",
)

# Source header aliases for each canonical column name, in order of preference.
COLUMN_ALIASES = {
    "symbol": ["company_id", "ticker", "stock_symbol", "id"],
    "revenue": ["sales", "total_income", "revenue_from_operations", "turnover"],
    "net_profit": ["pat", "profit_after_tax", "net_income"],
    "expenses": ["total_expenses", "expenditure"],
    "operating_profit": ["ebitda", "pbit"],
    "borrowings": ["total_debt", "debt", "long_term_borrowings"],
    "equity_capital": ["share_capital"],
    "reserves": ["retained_earnings", "reserves_and_surplus"],
    "operating_cash_flow": ["operating_activity"],
    "investing_cash_flow": ["investing_activity"],
}
# Accepted headers for raw columns that COLUMN_ALIASES does not cover, in order of preference.
HEADER_ALIASES = {
    "id": ["symbol", *COLUMN_ALIASES["symbol"]],
    "company_id": ["symbol", *COLUMN_ALIASES["symbol"]],
    "company_name": ["company_name", "name"],
    "sector": ["sector", "sector_name"],
    "year": ["year", "period_name"],
    "dividend_payout": ["dividend_payout", "dividend_payout_pct", "dividend_pct"],
}
