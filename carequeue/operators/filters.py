"""Filter predicates and named rule sets. Null values fail a predicate unless documented otherwise."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from carequeue.functions.columns import ColumnOrName, column, null_as_false
from carequeue.functions.dates import DateLike, day, shift_days
from carequeue.functions.text import text_in

Rules = Mapping[str, Column]


def within_lookback(timestamp: ColumnOrName, run_date: DateLike, days: int) -> Column:
    """Check that a timestamp is at most ``days`` before the run date. Future dates also pass."""
    return day(timestamp) >= shift_days(run_date, -days)


def open_or_recent(end: ColumnOrName, run_date: DateLike, days: int) -> Column:
    """Check that an end date is null or at most ``days`` before the run date."""
    return column(end).isNull() | within_lookback(end, run_date, days)


def not_expired(expiry: ColumnOrName, run_date: DateLike) -> Column:
    """Check that an expiry date is null or falls on or after the run date."""
    return open_or_recent(expiry, run_date, 0)


def not_in(
    value: ColumnOrName,
    excluded: Sequence[int] | Sequence[str],
    ignore_case: bool = False,
) -> Column:
    """Check that a code or string is not in an exclusion list. If the list is empty, all values pass, even null."""
    if not excluded:
        return lit(True)
    if isinstance(excluded[0], str):
        return ~text_in(value, excluded, ignore_case)
    return ~column(value).isin(*excluded)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are no conditions."""
    return reduce(and_, conditions, lit(True))


def disable_rules(rules: Rules, names: Collection[str]) -> Rules:
    """Return the rules with the named ones replaced by an always-true predicate."""
    return {name: lit(True) if name in names else rule for name, rule in rules.items()}


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that pass every rule. Spark pushes each predicate down to the table it references."""
    return df.filter(all_of(rules.values()))


def rule_flags(rules: Rules, overall: str) -> list[Column]:
    """Return a non-null boolean column per rule, plus one named ``overall`` that is true when all rules pass."""
    return [
        null_as_false(rule).alias(name)
        for name, rule in {**rules, overall: all_of(rules.values())}.items()
    ]
