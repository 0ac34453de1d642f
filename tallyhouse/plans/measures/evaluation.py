"""Evaluate measures in a grouping and filter context.

Only the required fact tables are read. They are unioned rather than joined, so each measure
covers all rows of its own fact table and one aggregation computes all measures. A comparison that
ignores some filters is aggregated separately and joined back to the result.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from tallyhouse.functions.ratios import derived_metrics
from tallyhouse.operators.frames import join_null_safe, union_all
from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.measures.library import MEASURES
from tallyhouse.plans.measures.model import (
    LEVEL_ATTRIBUTES,
    PERIOD_ATTRIBUTES,
    Aggregate,
    Comparison,
    Context,
    Formula,
    Measure,
)
from tallyhouse.plans.scoring.score_table import read_stored_scores
from tallyhouse.schemas import DIM_COMPANY, SCORES, UNKNOWN, Table
from tallyhouse.sources.warehouse import Warehouse


def evaluate(
    warehouse: Warehouse, measure_names: Sequence[str], context: Context
) -> DataFrame:
    """Return the grouping attributes and requested measures for each group that has fact rows."""
    measures = _resolve_dependencies(measure_names)
    aggregates = {name: m for name, m in measures.items() if isinstance(m, Aggregate)}
    if not aggregates:
        raise ValueError("At least one measure must aggregate a fact")

    required_attributes = [
        a for m in measures.values() for a in m.attributes if a in context.fixed
    ]
    grouping = list(dict.fromkeys([*context.by, *required_attributes]))

    cells = _compute_aggregates(warehouse, aggregates, context, grouping)
    for name, measure in measures.items():
        match measure:
            case Formula():
                attribute_cols = (
                    col(a) if a in grouping else lit(None) for a in measure.attributes
                )
                cells = cells.withColumn(
                    name, measure.compute(*map(col, measure.needs), *attribute_cols)
                )
            case Comparison(
                attributes=attributes
            ) if attributes and context.fixed.isdisjoint(attributes):
                cells = cells.withColumn(name, lit(None).cast(measure.sql_type))
            case Comparison() if context.filters.keys().isdisjoint(measure.ignores):
                cells = measure.add(cells, grouping, name)
            case Comparison():
                comparison_df = _compute_aggregates(
                    warehouse, aggregates, context, grouping, measure.ignores
                )
                cells = _join_measure(
                    cells, measure.add(comparison_df, grouping, name), grouping, name
                )
    return cells.select(*context.by, *measure_names)


def _join_measure(
    cells: DataFrame, source_df: DataFrame, grouping: Sequence[str], name: str
) -> DataFrame:
    """Add a measure from ``source_df`` to ``cells``, matching on the grouping columns."""
    measure_df = source_df.select(*grouping, name)
    if not grouping:
        return cells.withColumn(name, measure_df.scalar())
    return join_null_safe(cells, measure_df, grouping, "left")


def _resolve_dependencies(measure_names: Iterable[str]) -> dict[str, Measure]:
    """Return the requested measures and their dependencies in topological order."""
    resolved = {}
    for name in measure_names:
        if name not in MEASURES:
            raise ValueError(
                f"Unknown measure {name!r}; choose from {sorted(MEASURES)}"
            )
        resolved |= _resolve_dependencies(MEASURES[name].needs) | {name: MEASURES[name]}
    return resolved


def _compute_aggregates(
    warehouse: Warehouse,
    aggregates: Mapping[str, Aggregate],
    context: Context,
    grouping: Sequence[str],
    ignored_filters: Collection[str] = (),
) -> DataFrame:
    facts = dict.fromkeys(aggregate.fact for aggregate in aggregates.values())
    fact_by_latest_col = {a.latest: a.fact for a in aggregates.values() if a.latest}
    attributes = {*grouping, *context.filters, *fact_by_latest_col}
    active_filters = {
        name: values
        for name, values in context.filters.items()
        if name not in ignored_filters
    }
    df = _apply_filters(
        _union_facts(warehouse, facts, attributes, context.all_periods), active_filters
    )

    for column, fact in fact_by_latest_col.items():
        filters, period_cols = context.filters, []
        if column in PERIOD_ATTRIBUTES:
            filters = {
                name: values
                for name, values in filters.items()
                if name in PERIOD_ATTRIBUTES
            }
            period_cols = [name for name in grouping if name in PERIOD_ATTRIBUTES]
        fact_df = _union_facts(
            warehouse, [fact], {*filters, column}, context.all_periods
        )
        latest_df = (
            _apply_filters(fact_df, filters)
            .groupBy(*period_cols)
            .agg(F.max(column).alias(f"latest_{column}"))
        )
        if period_cols:
            df = Lookup.of(latest_df).joined_to(df, period_cols, "left")
        else:
            df = df.withColumn(f"latest_{column}", latest_df.scalar())
    return df.groupBy(*grouping).agg(
        *(expr(f"{a.sql} AS {n}") for n, a in aggregates.items())
    )


def _union_facts(
    warehouse: Warehouse,
    facts: Iterable[Table],
    attributes: Collection[str],
    all_periods: bool,
) -> DataFrame:
    """Union the fact tables and join dimensions to provide at least the given attributes."""
    df = union_all(
        (
            read_stored_scores(warehouse)
            if fact is SCORES
            else warehouse.table(fact).withColumns(derived_metrics(fact))
        )
        for fact in facts
    )
    if not all_periods:
        df = df.join(warehouse.dated_periods("period_name"), "year_id")
    elif any(name in attributes for name in PERIOD_ATTRIBUTES):
        df = df.join(warehouse.periods("period_name"), "year_id", "left")

    sector = coalesce("sector_name", lit(UNKNOWN))
    df = df.join(
        warehouse.table(DIM_COMPANY).withColumn("sector", sector), "company_id"
    )
    if any(name in attributes for name in LEVEL_ATTRIBUTES):
        levels_sql = "stack(3, 'market', 'All', 'sector', sector, 'company', symbol)"
        df = df.selectExpr("*", f"{levels_sql} AS ({', '.join(LEVEL_ATTRIBUTES)})")
    return df


def _apply_filters(df: DataFrame, filters: Mapping[str, Sequence]) -> DataFrame:
    for name, values in filters.items():
        is_allowed = col(name).isin(list(values))
        df = df.filter(is_allowed | isnull(name) if None in values else is_allowed)
    return df
