"""Build small test datasets. All companies, amounts and malformed values are synthetic."""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schemas import AMOUNT_TYPE, FACTS, RAW_STATEMENTS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(18, 2),
}
# Columns added by the load jobs, which an externally supplied warehouse does not have.
DERIVED_COLUMNS = {
    "net_profit_margin_pct",
    "expense_ratio_pct",
    "source_row_no",
    "debt_to_equity",
    "free_cash_flow",
}


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def make_company(
    company_id: int, symbol: str, sector: str | None = "Tech", **overrides
) -> dict:
    defaults = {
        "symbol": symbol,
        "company_name": f"{symbol} Ltd",
        "sector_name": sector,
    }
    return {"company_id": company_id, **defaults, **overrides}


def make_march_periods(*years: int) -> list[dict]:
    """Return a March period row for each year, using the year as its ID."""
    return [
        {"year_id": year, "fiscal_year": year, "period_name": f"Mar {year}"}
        for year in years
    ]


def statements(*rows: Mapping) -> dict[str, list[dict]]:
    """Project rows of keys and amounts onto the columns of each of the four fact tables."""
    return {
        fact.name: [
            {column: value for column, value in row.items() if column in fact.columns}
            for row in rows
        ]
        for fact in FACTS
    }


def make_line_rows(files: Mapping[str, str]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, content in files.items()
        for line_no, line in enumerate(content.split("\n"), 1)
    ]


EDGE_CASE_FILES = {
    "a/dump.sql": """-- INSERT INTO `cashflow` VALUES (0,'commented out');
/*!40101 SET NAMES utf8 */;
CREATE TABLE `companies` (
  `id` varchar(255)
);
INSERT INTO `companies` VALUES ('A','it''s (x), y',NULL,''),( 'B' ,'a;b','NULL',' c\\'),();
insert into Notes (id, `values`) values
  (1, 'starts here),(

  -- a comment in between
  and ends here', null), (2,
  NOW(), -2.50 ), (
  3, 'say "hi", VALUES (4)'),
  (5);
INSERT INTO `lost` VALUES (1),
INSERT INTO `profitandloss` VALUES (1,'s1','Mar-24',10,5,5,1,'(4)',1,9),(2,'S1','Mar 2024',20);
INSERT INTO `profitandloss`
VALUES (3,' S1','Mar 2024',NULL,5,5,1,4,1,9),(4,'S2','Mar 2025','1,000',1,1,1,1,1,1),
(5,'NOBODY','Mar 2024',1,1,1,1,1,1,1),(6,'S3','TTM',1,1,1,1,1,1,1);
(7, 'stray');
INSERT INTO `documents` VALUES (1,'whole'),(2,'cut (2) off;
INSERT INTO `documents` SELECT max(id), min(id), sum(id)
FROM other;
INSERT INTO `cashflow` VALUES (1,'never finished'),""",
    "b c/dump.sql": "(2,'not the end of the other file');\nINSERT INTO `db`.`T` VALUES(1);",
    "a/old_dump.sql": "INSERT INTO `ignored` VALUES (1);",
    "a/analysis.csv": """id,company_id,a,b,c,d
1, s1 ,5 Years: -2.5%,TTM: 4%,1 year:7.%,Last Year: 9%
2,null,"10  YEARS:\t11%, or 3 Years: 1%",5 Years 14%,99999999999 Years: 1%,
\t
3,S2,short
4,S2,a,b,c,d,long""",
    "b c/analysis.csv": "1,S1,a,header,that looks,like data",
    "a/prosandcons.csv": '''id,company_id,pros,cons
1,s1,"Pays ""well"", often", None
2,nobody,5" pipes \\,"never closed, ₹
3,,"a"b,""
3,,"a"b,""''',
    "a/profitandloss.sheet.csv": """"Desk, unaudited",,
2025,6,draft
,Ticker, Fiscal Year ,Turnover,Sales,P.A.T.,Remarks,Unnamed: 7,Nanny,sales
x,s1,2024,1,"1,000",(50),,u,n,7,beyond
x,,2024,1,2,3
,S2,null,1,0,5
,S3""",
    "a/balancesheet.sheet.csv": "Id,Year,Debt,Share Capital\nS1,Mar-98,10,4\nS2,ttm,10,0",
    "b c/balancesheet.sheet.csv": (
        "Symbol,Period Name,Year,Borrowings,Equity Capital,Reserves\n"
        "S1,,2020,10,4,\nS2,FY25,2020,10,4,1"
    ),
    "a/cashflow.sheet.csv": "Id,Operating Activity,Net Cash Flow\nS1,5,2",
    "b c/cashflow.sheet.csv": "Id,Operating Activity,Investing Activity\nS1,5,(2)\nS2,5,n/a",
    "b c/profitandloss.sheet.csv": "1,2\n3,4\n5,6",
    "a/companies.sheet.csv": "Only,A Header",
    "a/documents.sheet.csv": ",,\n\n",
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate tables from small value pools so that ties and edge-case combinations are common."""
    rng = random.Random(7)
    choice = rng.choice
    sectors = ["Tech"] * 5 + ["tech", "Unknown", "Hôtels, Cafés", None, None]
    companies = [
        make_company(
            n,
            f"S{n}",
            choice(sectors),
            industry=choice(["Tools", None]),
            listing_date=listing_date,
        )
        for n, listing_date in enumerate([date(1999, 1, 2), None] * 20, 1)
    ]
    companies += [
        make_company(41, "TOP", "Alone", company_name='The "Top"\nCo'),
        make_company(42, "^ALPHA", company_name="Moto_rs %"),
        make_company(43, "NOFACTS", "Idle"),
    ]
    labels = [
        (2020, "Mar 2020"),
        (2022, "Mar 2022"),
        (2024, "Mar 2024"),
        (2021, "2021"),
    ]
    labels += [
        (9999, "TTM"),
        (2015, "Jun 2019 15"),
        (2019, "Jun 2019 15"),
        (2023, "FY23"),
    ]
    labels += [(2024, "Dec 2024"), (2025, "Mar 2025")]
    periods = [
        {
            "year_id": n,
            "fiscal_year": year,
            "period_name": name,
            "sort_order": choice([year, None]),
        }
        for n, (year, name) in enumerate(labels, 1)
    ]
    amounts = [
        None,
        0,
        0,
        -10,
        10,
        10,
        20,
        50,
        90,
        100,
        100,
        "0.35",
        "1.1",
        "123456789.01",
    ]
    tables = {"dim_company": companies, "dim_year": periods}
    for fact in FACTS:
        amount_columns = [
            name for name, data_type in fact.columns.items() if data_type == AMOUNT_TYPE
        ]
        tables[fact.name] = [
            {"company_id": company_id, "year_id": year_id}
            | {name: choice(amounts) for name in amount_columns}
            for company_id in [*range(1, 43), 44, 45]
            for year_id in [*range(1, 10), 11]
            if rng.random() < 0.9
        ]

    symbols = ["S1"] * 6 + [
        " s2\t",
        "S3\r\n",
        "s4",
        "NEW",
        "new2",
        "NAMELESS",
        "GHOST",
        "NOFACTS",
    ]
    symbols += ["Null", "", None, "X" * 21]
    cells = [
        None,
        "",
        " nan ",
        "-",
        "inf",
        "12%",
        "₹1,200",
        "(840)",
        "(-5)",
        "1,23,456.50",
        "0",
    ]
    cells += [
        "8.49E+02",
        "38.005",
        "-.005",
        "+7.",
        "1e17",
        "\t3\r\n",
        "()",
        "١٢",
        "3",
        "-3",
    ]
    years = [
        "Mar 2024",
        "Mar-24",
        " Mar-25\n",
        "MAR 2025",
        "Dec-2012",
        "Oct-98",
        "FY23",
        "FY25",
    ]
    years += [
        "ttm",
        "Jun 2019 15",
        "2021",
        "123456",
        "Q1",
        "None",
        None,
        "Mar 2024" + " x" * 9,
    ]
    names = ["A\tB\nC", " É ", "n" * 256, ""]
    tables["raw_companies"] = [
        {
            "id": symbol,
            "company_name": None if symbol == "NAMELESS" else choice(names),
            "sector": choice(
                [" Tech", "Fresh", "fresh", "Unknown", "nu\tll", "NONE", None]
            ),
            "industry": choice(["Tools ", "Toys", "nan", None]),
        }
        | {
            name: choice(cells)
            for name in ["face_value", "book_value", "roe_percentage"]
        }
        for symbol in rng.choices([s for s in symbols if s != "GHOST"], k=40)
    ]
    for raw_table in RAW_STATEMENTS:
        tables[raw_table.name] = [
            {"company_id": choice(symbols), "year": choice(years)}
            | {name: choice(cells) for name in raw_table.amounts}
            for _ in range(250)
        ]

    start_time = datetime(2025, 3, 30, 2)
    offsets = [0, 0, 299.999, 300, 301, 599.5, 600, 899, 900]
    quotes = [
        {
            "quote_id": quote_id,
            "symbol": choice(
                ["S1"] * 9 + ["s1", "^ALPHA", None, *(f"S{n}" for n in range(2, 30))]
            ),
            "quoted_at": choice(
                [None, *(start_time + timedelta(seconds=s) for s in offsets)]
            ),
            "price": choice(
                [None, 0.0, float("nan"), -1.0, 5.0, float(quote_id), float(quote_id)]
            ),
            "day_change": choice([None, 1.5]),
            "market_cap": choice([None, 100.0]),
        }
        for quote_id in range(1, 200)
    ]
    tables["quotes"] = quotes + rng.sample(quotes, 60)
    tables["landing_lines"] = make_line_rows(EDGE_CASE_FILES)[::-1]
    return tables
