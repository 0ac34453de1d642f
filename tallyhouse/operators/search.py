"""Binary search in sorted arrays."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def with_leading_counts(
    df: DataFrame, max_length: int, predicates: Mapping[str, str]
) -> DataFrame:
    """For each ``{name: predicate}``, add the number of leading array elements that satisfy it.

    A predicate is SQL such as ``get(bounds, {index}) < value`` and must be false from some index
    onwards. ``max_length`` is an upper bound on array length. Each search step is a separate
    projection so that it uses codegen; a higher-order function would be interpreted.
    """
    input_columns = df.columns
    df = df.selectExpr(*input_columns, *(f"0 AS {name}" for name in predicates))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        step_exprs = (
            f"{name} + IF({predicate.format(index=f'{name} + {step - 1}')}, {step}, 0) AS {name}"
            for name, predicate in predicates.items()
        )
        df = df.selectExpr(*input_columns, *step_exprs)
    return df
