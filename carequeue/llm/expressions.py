"""Helpers for building per-row array expressions with built-in functions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once per row. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda x: func(x))[0]
