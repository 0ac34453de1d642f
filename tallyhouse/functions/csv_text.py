"""CSV records of unknown or varying width, which ``from_csv`` and ``to_csv`` cannot hold."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    contains,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_CELL = rf'(?s)^"({_INSIDE_QUOTES})"?(.*)'
_UNCLOSED_QUOTE = rf'^(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'


def _unquote_cell(cell: Column) -> Column:
    inside = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    after = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(inside, after)).otherwise(cell)


def _quote_cell(cell: Column) -> Column:
    quote = lit('"')
    escaped = concat(quote, replace(cell, quote, lit('""')), quote)
    return when(cell.rlike(r'[",\r\n]'), escaped).otherwise(cell)


def split_csv(line: Column | str) -> Column:
    """The cells of one line.

    A quote opens a cell only as its first character, and an unclosed one runs to the line's end.
    Backslashes are plain text.
    """
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)
    has_quotes = contains(line, lit('"'))
    return when(has_quotes, transform(raw_cells, _unquote_cell)).otherwise(
        split(line, ",", -1)
    )


def join_csv(cells: Column | str) -> Column:
    """One line holding the cells, quoted where needed. A null cell is left empty."""
    return array_join(transform(cells, _quote_cell), ",", null_replacement="")


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Whether a quoted cell is still open at the line's end, and so goes on in the next line."""
    return (concat(lit('"'), line) if starts_inside else line).rlike(_UNCLOSED_QUOTE)


def closes_badly(line: Column) -> Column:
    """Whether a line that starts inside a quoted cell has more text right after its closing."""
    return line.rlike(rf'^{_INSIDE_QUOTES}"[^,]')


def has_unquoted_line_break(record: Column) -> Column:
    """Whether a record has a line break that no quotes enclose."""
    cell = rf'(?:"{_INSIDE_QUOTES}")?+[^,\r\n]*+'
    return record.rlike(rf"^(?:{cell},)*+{cell}[\r\n]")
