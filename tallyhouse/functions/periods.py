"""Parse and normalize period labels such as ``Mar-24``, ``FY25`` and ``ttm``."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_replace, regexp_substr, when

from tallyhouse.functions.cells import text
from tallyhouse.schemas import TTM, TTM_YEAR


def period_label(cell: Column | str) -> Column:
    """Return the label in its source format, with TTM normalized to uppercase."""
    return regexp_replace(text(cell), rf"(?i)^{TTM}\z", TTM)


def period_name(cell: Column | str) -> Column:
    """Normalize a label: ``Mar-24`` becomes ``Mar 2024`` and ``Mar-98`` becomes ``Mar 1998``.

    Only labels that fully match this format are rewritten, so ``Dec-2012`` is unchanged.
    """
    expanded = regexp_replace(
        period_label(cell), r"^([A-Za-z]+)-([0-4][0-9])\z", "$1 20$2"
    )
    return regexp_replace(expanded, r"^([A-Za-z]+)-([5-9][0-9])\z", "$1 19$2")


def fiscal_year(name: Column | str) -> Column:
    """Extract the first four consecutive digits as the year; null for ``TTM`` and ``FY25``."""
    return regexp_substr(name, lit("[0-9]{4}")).cast("int")


def trailing_year(label: Column) -> Column:
    """Parse the year from a label's last two to four digits, treating two digits as 20xx.

    This also handles ``FY25`` and TTM, but misparses ``Mar 2025 15`` as 2015.
    """
    digits = regexp_substr(label, lit(r"[0-9]{2,4}\z"))
    century = when(length(digits) == 2, 2000).otherwise(0)
    return when(label == TTM, TTM_YEAR).otherwise(digits.cast("int") + century)
