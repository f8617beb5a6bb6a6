"""Exact integer division and null-aware predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit

LONG_MAX = 2**63 - 1


def int_div(dividend: Column, divisor: int) -> Column:
    """Integer-divide, truncating towards zero. ``/`` casts to double and corrupts large keys."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Integer-divide by a positive divisor, rounding towards negative infinity."""
    return int_div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated or reported safely."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((is_true(condition).cast("int") for condition in conditions), lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
