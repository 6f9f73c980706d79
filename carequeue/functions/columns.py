"""Helpers for column references, aliases and null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column(value).alias(name) for name, value in columns.items()]


def null_as_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def null_as_zero(number: ColumnOrName) -> Column:
    """Coalesce a null number to 0."""
    return coalesce(number, lit(0))
