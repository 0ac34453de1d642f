"""Parse raw string cells into text, ticker symbols, amounts and growth rates.

These expressions never raise on malformed input: unparseable values become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    translate,
    upper,
    when,
)

from tallyhouse.schemas import AMOUNT_TYPE

WHITESPACE_CHARS = " \t\r\n"
# Placeholders that sources use for missing values, in lowercase.
NULL_TOKENS = ["", "null", "none", "nan"]
RUPEE_SIGN = "₹"

_DIGITS = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_DIGITS}(?:[eE][+-]?[0-9]++)?"
# Matches the part of a number that determines its value to two decimal places. An exponent on zero
# would overflow the cast, and an exponent longer than four digits would make it hang.
_SIGNIFICANT = rf"(?:[0.]++(?![0-9])|{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})?)"
_BLANKS = r"[ \t\r\n]*+"
_AMOUNT = (
    rf"^{_BLANKS}(?=(?:[+-]?{_NUMBER}|\({_NUMBER}\)){_BLANKS}\z)([+(-]?{_SIGNIFICANT})"
)
# Fast path: most amounts match this and can skip the more expensive regex.
_PLAIN_AMOUNT = r"^-?[0-9]++(?:\.[0-9]++)?\z"
_GROWTH = r"(?i)(?<![0-9])([0-9]++)\s*years?:\s*(-?[0-9]+\.?[0-9]*)%"


def trimmed(cell: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(cell, lit(WHITESPACE_CHARS))


def text(cell: Column | str) -> Column:
    """Return the trimmed cell, or null if it is empty or a null token (case-insensitive)."""
    value = trimmed(cell)
    return when(~lower(value).isin(NULL_TOKENS), value)


def single_line_text(cell: Column | str) -> Column:
    """Remove all tabs and line breaks, then apply ``text``."""
    return text(translate(cell, "\t\r\n", ""))


def symbol(cell: Column | str) -> Column:
    """Normalize the cell to an uppercase ticker symbol."""
    return upper(text(cell))


def _extract_or_null(cell: Column | str, pattern: str, group: int) -> Column:
    """Extract a group from the first match; return null, not an empty string, if there is none."""
    return get(regexp_extract_all(cell, lit(pattern), group), 0)


def amount(cell: Column | str) -> Column:
    """Parse an amount such as ``1,23,456.50``, ``(840)`` or ``8.49E+02``, exact to two decimals.

    Parentheses denote a negative number. Returns null for other text and on overflow.
    """
    cleaned = replace(cell, lit(","))
    signed = replace(_extract_or_null(cleaned, _AMOUNT, 1), lit("("), lit("-"))
    return (
        when(cleaned.rlike(_PLAIN_AMOUNT), cleaned)
        .otherwise(signed)
        .try_cast(AMOUNT_TYPE)
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def currency_amount(cell: Column | str, currency_symbol: str = RUPEE_SIGN) -> Column:
    """Parse like ``amount``, but allow a currency symbol and return 0 for unparseable cells."""
    return coalesce_zero(amount(replace(cell, lit(currency_symbol))))


def growth_horizon(cell: Column | str) -> Column:
    """The 5 of ``5 Years: -2.5%``; null for cells such as ``TTM: 4%``."""
    return _extract_or_null(cell, _GROWTH, 1).try_cast("int")


def growth_rate(cell: Column | str) -> Column:
    """The -0.025 of ``5 Years: -2.5%``; null for cells such as ``TTM: 4%``."""
    return _extract_or_null(cell, _GROWTH, 2).try_cast("double") / 100
