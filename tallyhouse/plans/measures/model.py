"""Measure types and their evaluation context."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from tallyhouse.schemas import Table

# ``sector`` is ``sector_name`` with nulls replaced by "Unknown".
COMPANY_ATTRIBUTES = (
    "company_id",
    "symbol",
    "company_name",
    "sector_name",
    "sector",
    "industry",
)
PERIOD_ATTRIBUTES = ("year_id", "fiscal_year", "period_name")
# Grouping by these returns the market, sector and company levels in one result.
LEVEL_ATTRIBUTES = ("group_level", "group_name")
ATTRIBUTES = (*COMPANY_ATTRIBUTES, *PERIOD_ATTRIBUTES, *LEVEL_ATTRIBUTES)


@dataclass(frozen=True)
class Context:
    """The grouping and filters of a dashboard query.

    The result has one row, or cell, per combination of the ``by`` attributes. ``filters`` maps
    attributes to their allowed values. Trailing twelve month (TTM) periods overlap fiscal years,
    so they are excluded unless ``all_periods`` is set.
    """

    by: Sequence[str] = ()
    filters: Mapping[str, Sequence] = field(default_factory=dict)
    all_periods: bool = False

    def __post_init__(self):
        if unknown := {*self.by, *self.filters} - set(ATTRIBUTES):
            raise ValueError(
                f"Unknown attributes {sorted(unknown)}; choose from {ATTRIBUTES}"
            )

    @property
    def fixed(self) -> set[str]:
        """The attributes that have a single value within each cell."""
        fixed = {
            *self.by,
            *(name for name, values in self.filters.items() if len(values) == 1),
        }
        if fixed & {"company_id", "symbol"}:
            fixed.update(COMPANY_ATTRIBUTES)
        if "year_id" in fixed:
            fixed.update(PERIOD_ATTRIBUTES)
        return fixed


@dataclass(frozen=True)
class Aggregate:
    """A SQL aggregate over one fact table.

    If ``latest`` names a column, the SQL can reference ``latest_<column>``: its maximum over the
    filtered fact rows. For a period attribute, the maximum is taken over the cell's periods,
    ignoring company filters.
    """

    fact: Table
    sql: str
    latest: str | None = None
    needs = ()
    attributes = ()


@dataclass(frozen=True)
class Formula:
    """A measure derived from other measures and attributes of the same cell.

    ``compute`` receives the measures in ``needs``, followed by ``attributes``. An attribute with
    multiple values within a cell is passed as null.
    """

    needs: Sequence[str]
    compute: Callable[..., Column]
    attributes: Sequence[str] = ()


@dataclass(frozen=True)
class Comparison:
    """A measure computed across cells, without applying the filters listed in ``ignores``.

    ``add`` receives the cells, their grouping attributes and the output column name. If
    ``attributes`` is non-empty and none of them is fixed, the measure is null, cast to ``sql_type``.
    """

    needs: Sequence[str]
    add: Callable[[DataFrame, Sequence[str], str], DataFrame]
    attributes: Sequence[str]
    ignores: Sequence[str]
    sql_type: str


type Measure = Aggregate | Formula | Comparison
