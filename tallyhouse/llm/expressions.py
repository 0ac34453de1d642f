"""Let bindings for intermediate values within a single Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across the lambdas of higher-order functions, and
    would re-evaluate an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
