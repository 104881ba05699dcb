"""Array expression helpers that complement Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if nested lambdas reference it repeatedly."""
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum of a numeric array, or the running maximum of a non-negative one.

    Each pass doubles the offset (Hillis-Steele scan), as appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return bind_once(values, scan)
