"""Synthetic texts and vectors, and pure Python reference implementations shared by operator tests."""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carequeue.sql_text import load_statement
from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    " a\x00b c\u00a0d É é 😀 ",
]
EDGE_CASE_TEXTS += ["x" * 70_000, "a\x1cb\x85c"]
EDGE_CASE_VECTORS = [
    None,
    [math.nan, 1.0],
    [math.inf, 1.0],
    [None, 1.0],
    [0.0, 0.0],
    [],
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "id size count score label row word tile first rank shard turn length matches n_words rate copies piece"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_text(rng: random.Random, num_words: int, letters: str = "abcdefgh") -> str:
    """Generate random words with a skewed frequency distribution."""
    weights = [1 / rank for rank in range(1, len(letters) + 1)]
    return " ".join(
        "".join(rng.choices(letters, weights, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("clash")
            for name in _INTERNAL_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def write_table(
    data_dir: Path, table_name: str, schema_ddl: str, rows: Iterable[tuple]
) -> str:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str, table_name: str
) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    expected = connection.sql(load_statement(query_name))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
