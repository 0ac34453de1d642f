"""DuckDB SQL fragments for cell parsing and ratios.

Each package's ``expected_sql`` module uses these to build single-node reference queries. The jobs
never run that SQL; the tests compare job output against its results.
"""

MARGIN = "(100 * net_profit::DECIMAL(22, 2))::DOUBLE / nullif(revenue, 0)::DOUBLE"
EQUITY = "(equity_capital::DECIMAL(19, 2) + reserves)::DOUBLE"
DEBT_TO_EQUITY = f"borrowings::DOUBLE / nullif({EQUITY}, 0)"


def trimmed(cell: str) -> str:
    return f"trim({cell}, ' ' || chr(9) || chr(13) || chr(10))"


def text(cell: str) -> str:
    value = trimmed(cell)
    return f"(CASE WHEN lower({value}) NOT IN ('', 'null', 'none', 'nan') THEN {value} END)"


def symbol(cell: str) -> str:
    return f"upper({text(cell)})"


def amount(cell: str) -> str:
    cleaned = trimmed(f"replace({cell}, ',', '')")
    signed = rf"regexp_replace({cleaned}, '^\((.*)\)$', '-\1')"
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"TRY_CAST(regexp_extract({signed}, '^{number_pattern}$') AS DECIMAL(18, 2))"


def label(cell: str) -> str:
    return (
        f"(CASE WHEN upper({trimmed(cell)}) = 'TTM' THEN 'TTM' ELSE {text(cell)} END)"
    )


def period(cell: str) -> str:
    value = trimmed(cell)
    return f"""(CASE WHEN regexp_full_match({value}, '[A-Za-z]+-[0-9][0-9]')
        THEN replace({value}, '-', CASE WHEN right({value}, 2) < '50' THEN ' 20' ELSE ' 19' END)
        ELSE {label(cell)} END)"""


def fiscal_year(name: str) -> str:
    return f"TRY_CAST(regexp_extract({name}, '[0-9]{{4}}') AS INTEGER)"


def trailing_year(name: str) -> str:
    digits = f"right(regexp_extract({name}, '[0-9]*$'), 4)"
    return f"""(CASE WHEN {name} = 'TTM' THEN 9999
        WHEN length({digits}) = 2 THEN 2000 + TRY_CAST({digits} AS INTEGER)
        WHEN length({digits}) > 2 THEN TRY_CAST({digits} AS INTEGER) END)"""


def union(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)
