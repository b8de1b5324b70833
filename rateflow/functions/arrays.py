"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def lower_median(values: Column) -> Column:
    """Return the median, using the lower middle value for even-length arrays, or null for an empty array."""
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))
