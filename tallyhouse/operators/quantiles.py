"""Exact quantiles without sorting or shuffling the rows.

Spark's ``percentile`` collects every distinct value in one task. Instead, a quantile sketch
estimates a narrow interval around each requested position, an exact count determines which
interval contains it, and this repeats until the interval is small enough to sort. Each iteration
shrinks the interval about 1000x and takes two scans, shared by all columns and positions.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    when,
)

from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.sizing import small_group_rows

# The sketch's relative rank error is at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


def estimated_quantiles(column: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an aggregate that approximates the given quantiles with a fixed-size sketch."""
    return approx_percentile(column, list(probabilities), SKETCH_ACCURACY)


@dataclass(frozen=True)
class _Interval:
    """An open interval of a column's values, at sorted positions ``start`` to ``stop - 1``."""

    column: str
    low: float | None
    high: float | None
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start

    def values(self) -> Column:
        value = col(self.column)
        above_low = lit(True) if self.low is None else value > self.low
        below_high = lit(True) if self.high is None else value < self.high
        return when(above_low & below_high, value)

    def picked(self, positions: Sequence[int]) -> Column:
        sorted_values = sort_array(collect_list(self.values()))
        return array(*(sorted_values[position - self.start] for position in positions))

    def pivots(self, positions: Sequence[int]) -> Column:
        centres = [(position - self.start) / self.size for position in positions]
        margin = 2 / SKETCH_ACCURACY
        bounds = [
            min(1.0, max(0.0, c + offset))
            for c in centres
            for offset in (-margin, margin)
        ]
        return estimated_quantiles(self.values(), bounds)


class Distribution:
    """Exact order statistics for selected double columns of a checkpointed DataFrame.

    Nulls are ignored. Only aggregated results are collected to the driver. Any ``metrics`` are
    observed while the rows are checkpointed.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], /, **metrics: Column):
        source = checkpoint(
            rows, **{name: F.count(name) for name in columns}, **metrics
        )
        self.rows = source.rows
        self.row_count = source.count
        self.observed = source.observed
        self.value_counts: Mapping[str, int] = {
            name: source.observed[name] for name in columns
        }

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> dict[str, list[float | None]]:
        """Return each column's linearly interpolated quantiles, all None if it has no values."""
        positions = {
            name: [probability * (count - 1) for probability in probabilities]
            for name, count in self.value_counts.items()
            if count
        }
        value_at = self.order_statistics(
            (name, round_fn(position))
            for name in positions
            for position in positions[name]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(name: str, position: float) -> float:
            lower = value_at[name, math.floor(position)]
            upper = value_at[name, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        defaults = {name: [None] * len(probabilities) for name in self.value_counts}
        return defaults | {
            name: [interpolate(name, p) for p in positions[name]] for name in positions
        }

    def order_statistics(
        self, targets: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value at each ``(column, position)``, zero-based in ascending order."""
        searches = defaultdict(list)
        for name, position in sorted(set(targets)):
            searches[_Interval(name, None, None, 0, self.value_counts[name])].append(
                position
            )

        sort_limit = small_group_rows(self.rows.sparkSession)
        resolved = {}
        while searches:
            agg_exprs = [
                (
                    interval.picked(positions)
                    if interval.size <= sort_limit
                    else interval.pivots(positions)
                )
                for interval, positions in searches.items()
            ]
            filtered_df = self.rows.filter(
                coalesce(*(i.values() for i in searches)).isNotNull()
            )
            pivots = {}
            for interval, values in zip(
                searches, filtered_df.agg(*agg_exprs).first(), strict=True
            ):
                if interval.size <= sort_limit:
                    keys = [
                        (interval.column, position) for position in searches[interval]
                    ]
                    resolved.update(zip(keys, values, strict=True))
                else:
                    pivots[interval] = sorted(set(values))
            searches, pivot_matches = self._narrowed(searches, pivots)
            resolved.update(pivot_matches)
        return resolved

    def _narrowed(
        self,
        searches: Mapping[_Interval, list[int]],
        pivots: Mapping[_Interval, list[float]],
    ) -> tuple[dict[_Interval, list[int]], dict[tuple[str, int], float]]:
        """Split intervals at their pivots and return the remaining searches and pivot matches."""
        spans = self._spans([(i.column, pivot) for i in pivots for pivot in pivots[i]])
        remaining, resolved = defaultdict(list), {}
        for interval in pivots:
            name = interval.column
            for position in searches[interval]:
                low = interval.low
                high = interval.high
                start = interval.start
                stop = interval.stop
                for pivot in pivots[interval]:
                    span = spans[name, pivot]
                    if position in span:
                        resolved[name, position] = pivot
                    elif span.stop <= position:
                        low, start = pivot, span.stop
                    elif span.start < stop:
                        high, stop = pivot, span.start
                if (name, position) not in resolved:
                    remaining[_Interval(name, low, high, start, stop)].append(position)
        return remaining, resolved

    def _spans(
        self, values: Sequence[tuple[str, float]]
    ) -> dict[tuple[str, float], range]:
        """Return the range of positions each ``(column, value)`` occupies in its sorted column."""
        if not values:
            return {}
        exprs = (array(count_if(col(c) < v), count_if(col(c) <= v)) for c, v in values)
        bounds = self.rows.agg(*exprs).first()
        return {value: range(*pair) for value, pair in zip(values, bounds, strict=True)}
