"""Column expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, size, split, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise the optimizer may inline the expression into a higher-order function's lambda and
    re-evaluate it for every array element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def split_words(text: Column, separators: str) -> Column:
    """Split ``text`` on the regex character class ``separators``, dropping empty tokens."""
    return array_remove(split(text, f"{separators}+"), "")


def array_length(array: Column) -> Column:
    """Return the array size as a long."""
    return size(array).cast("long")
