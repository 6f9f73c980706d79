"""String comparison and normalization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    rtrim,
    split,
    transform,
    trim,
    upper,
    when,
)

from carequeue.functions.columns import ColumnOrName, column


def text_in(
    text: ColumnOrName, values: Iterable[str], ignore_case: bool = False
) -> Column:
    """Check whether ``text`` is in ``values``, ignoring trailing spaces as a SQL database does."""
    trimmed = rtrim(text)
    trimmed_values = [value.rstrip(" ") for value in values]
    if ignore_case:
        return lower(trimmed).isin([value.lower() for value in trimmed_values])
    return trimmed.isin(trimmed_values)


def is_yes(flag: ColumnOrName, ignore_case: bool = False) -> Column:
    """Check whether a Y/N flag is set."""
    return text_in(flag, ["Y"], ignore_case)


def unless_blank(text: ColumnOrName) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return when(trim(text) != "", column(text))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return lower(trim(unless_blank(text)))


def split_codes(code_list: ColumnOrName) -> Column:
    """Split a comma-separated string into an array of distinct uppercase codes."""
    codes = transform(split(code_list, ","), lambda code: upper(trim(code)))
    return array_distinct(array_remove(codes, ""))
