"""Financial statement ratios, using the warehouse's column names.

Sums and products use exact decimal arithmetic; only the final division uses doubles.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from tallyhouse.schemas import AMOUNT_TYPE, BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, Table


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def ratio(
    numerator: Column | str, divisor: Column | str, on_zero: float | None = None
) -> Column:
    """Divide without rounding: ``on_zero`` for a zero divisor, else null for a null operand."""
    divisor = _to_double(divisor)
    quotient = try_divide(_to_double(numerator), divisor)
    return (
        quotient if on_zero is None else when(divisor == 0, on_zero).otherwise(quotient)
    )


def growth(value: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous``; null if either is null or ``previous`` is 0."""
    return ratio(value, previous) - 1


def clip(value: Column, low: float | None, high: float | None) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``least`` and ``greatest``, preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale the value so ``low`` maps to 0 and ``high`` to 1; return 0 if the bounds are equal."""
    if low == high:
        return when(value.isNotNull(), 0.0)
    return (value - low) / (high - low)


def equity() -> Column:
    return col("equity_capital") + col("reserves")


def margin_pct(on_zero: float | None = None) -> Column:
    return ratio(col("net_profit") * 100, "revenue", on_zero)


def expense_ratio_pct(on_zero: float | None = None) -> Column:
    return ratio(col("expenses") * 100, "revenue", on_zero)


def debt_to_equity(on_zero: float | None = None) -> Column:
    return ratio("borrowings", equity(), on_zero)


def free_cash_flow() -> Column:
    return col("operating_cash_flow") + col("investing_cash_flow")


def stored_interest_coverage() -> Column:
    """Return operating profit / interest to two decimals, or operating profit if interest is 0."""
    quotient = try_divide("operating_profit", "interest").try_cast(AMOUNT_TYPE)
    return when(col("interest") == 0, col("operating_profit")).otherwise(quotient)


def derived_metrics(
    fact_table: Table, on_zero: float | None = None
) -> dict[str, Column]:
    """Return a fact table's derived columns by name; ratios are ``on_zero`` for a zero divisor."""
    if fact_table is PROFIT_LOSS:
        return {
            "net_profit_margin_pct": margin_pct(on_zero),
            "expense_ratio_pct": expense_ratio_pct(on_zero),
        }
    if fact_table is BALANCE_SHEET:
        return {"debt_to_equity": debt_to_equity(on_zero)}
    return {"free_cash_flow": free_cash_flow()} if fact_table is CASH_FLOW else {}
