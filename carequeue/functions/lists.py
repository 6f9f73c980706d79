"""Helpers for multi-valued attributes, such as races, contacts and specialties, stored as arrays of structs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from carequeue.functions.columns import ColumnOrName


def filter_field_values(entries: ColumnOrName, field: str, **filters: int) -> Column:
    """Return an array of the ``field`` values of all entries that match the equality ``filters``."""

    def matches(entry: Column) -> Column:
        return reduce(
            and_, (entry[name] == expected for name, expected in filters.items())
        )

    return F.filter(entries, matches)[field]


def first_line(entries: ColumnOrName, field: str) -> Column:
    """Return the ``field`` values on line 1. There may be none or several, and there is no fallback to line 2."""
    return filter_field_values(entries, field, line=1)
