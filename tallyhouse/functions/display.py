"""Human-readable labels and number formatting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when


def first_matching_label(rules: Iterable[tuple[Column, str]], default: str) -> Column:
    """Return the label of the first matching rule. A null condition is treated as false."""
    return coalesce(
        *(when(condition, label) for condition, label in rules), lit(default)
    )


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double as fixed-point text, rounded half away from zero, with no negative zero.

    Rounding to nine decimals first prevents floating-point error from affecting ties.
    """
    return F.round(value.try_cast("decimal(38,9)"), decimals).cast("string")


def format_percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. -0.035 as ``-3.5%``."""
    return concat(format_fixed_point(fraction * 100, 1), lit("%"))
