"""Slow, sequential reference implementations of the file readers, parsing character by character."""

import csv
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.comparing import run_duckdb_query

WHITESPACE = " \t\r\n"


def read_landed_files(folder: str, name_filter) -> dict[str, list[tuple[int, str]]]:
    files = defaultdict(list)
    for path, line_no, line in run_duckdb_query(
        folder, "FROM landing_lines ORDER BY ALL"
    )[1]:
        if name_filter(path.rpartition("/")[2]):
            files[path].append((line_no, line))
    return files


def text(cell: str | None) -> str | None:
    cell = (cell or "").strip(WHITESPACE)
    return None if cell.lower() in ("", "null", "none", "nan") else cell


def symbol(cell: str | None) -> str | None:
    return text(cell) and text(cell).upper()


def amount(cell: str | None) -> Decimal | None:
    cleaned = (cell or "").replace(",", "").strip(WHITESPACE)
    if cleaned.startswith("(") and cleaned.endswith(")"):
        cleaned = "-" + cleaned[1:-1]
    if not set(cleaned) <= set("0123456789+-.eE"):
        return None
    try:
        number = Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except ArithmeticError:
        return None
    return number if abs(number) < 10**16 else None


def parse_period(cell: str | None) -> str | None:
    label = text(cell)
    if match := re.fullmatch("([A-Za-z]+)-([0-9]{2})", label or ""):
        return f"{match[1]} {int(match[2]) + (2000 if int(match[2]) < 50 else 1900)}"
    return "TTM" if symbol(cell) == "TTM" else label


def fiscal_year(name: str | None) -> int | None:
    match = re.search("[0-9]{4}", name or "")
    return match and int(match[0])


def split(line: str) -> list[str]:
    return next(csv.reader([line]), None) or [""]


def parse_dump_tuples(folder: str) -> list[tuple]:
    """Return (file, start line, tuple number, table, cells, full statement) for each INSERT tuple."""
    results = []
    for path, lines in read_landed_files(folder, "dump.sql".__eq__).items():
        start_line_no, statement_lines = None, []
        for line_no, line in lines:
            line = line.strip(WHITESPACE)
            if not line or line.startswith(("--", "/*")):
                continue
            if line.upper().startswith("INSERT INTO"):
                start_line_no, statement_lines = line_no, []
            statement_lines.append(line)
            if start_line_no and line.endswith(";"):
                statement = " ".join(statement_lines)
                table = statement.split()[2].replace("`", "").lower()
                _, *body = re.split("(?i) values", statement, maxsplit=1)
                for tuple_no, cells in enumerate(_parse_tuples("".join(body)), 1):
                    results.append(
                        (path, start_line_no, tuple_no, table, cells, statement)
                    )
                start_line_no = None
    return results


def _parse_tuples(body: str):
    in_quotes, depth, values = False, 0, [""]
    for character in body:
        in_quotes ^= character == "'"
        is_closing_paren = character == ")" and not in_quotes and depth > 0
        depth -= is_closing_paren
        if depth == 1 and character == "," and not in_quotes:
            values.append("")
        elif depth:
            values[-1] += character
        elif is_closing_paren:
            yield [_value(value.strip(WHITESPACE)) for value in values]
            values = [""]
        depth += character == "(" and not in_quotes


def _value(value: str) -> str | None:
    if value.startswith("'") and value.endswith("'"):
        return value[1:-1].replace("''", "'") or None
    return None if value.upper() in ("", "NULL") else value


def parse_sheet_rows(folder: str) -> list[tuple]:
    """Return (file, line number, header line number, column names, cells) for each sheet data row."""
    results = []
    for path, lines in read_landed_files(
        folder, lambda name: name.endswith(".sheet.csv")
    ).items():
        rows = [
            (line_no, [text(cell) for cell in split(line)]) for line_no, line in lines
        ]
        header_no, header = next(
            (row for row in rows if _looks_like_header(row[1])), rows[0]
        )
        names = [cell and cell.lower().replace(" ", "_") for cell in header]
        data = [(n, cells + [None] * len(names)) for n, cells in rows if n > header_no]
        column_indices = [
            index
            for index, name in enumerate(names)
            if name
            and not name.startswith(("nan", "unnamed"))
            and any(c[index] for _, c in data)
        ]
        results += [
            (
                path,
                line_no,
                header_no,
                [names[i] for i in column_indices],
                [cells[i] for i in column_indices],
            )
            for line_no, cells in data
            if column_indices and cells[column_indices[0]]
        ]
    return results


def _looks_like_header(cells: list[str | None]) -> bool:
    non_empty = [cell for cell in cells if cell]
    return (
        len(non_empty) >= 2
        and sum(amount(cell) is None for cell in non_empty) > len(non_empty) / 2
    )


def records(folder: str, dataset: str) -> list[tuple[str, int, list[str]]]:
    """Return (file, line number, cells) for each non-blank line after the header."""
    return [
        (path, line_no, split(line))
        for path, lines in read_landed_files(folder, f"{dataset}.csv".__eq__).items()
        for line_no, line in lines[1:]
        if line.strip(WHITESPACE)
    ]
