"""Expressions over class-probability arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_n(probs: Column, n: int) -> Column:
    """The first n probabilities; any extra value belongs to no class."""
    return F.slice(probs, 1, n)


def argmax_index(values: Column) -> Column:
    """0-based index of the largest value, the earliest index winning ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def class_at(classes, index: Column) -> Column:
    return F.get(F.array(*[F.lit(c) for c in classes]), index)
