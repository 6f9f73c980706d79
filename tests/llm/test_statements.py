"""Test spelling groups and conversation repairs against their reference SQL, using synthetic words and turns."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame

from carequeue.llm.queries import build_repair_report
from carequeue.llm.spellings import group_spellings
from carequeue.sql_text import load_statement
from tests.building import create_dataframe
from tests.comparing import assert_same_rows


def run_reference_sql(statement_name: str, **tables: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    return connection.sql(load_statement(statement_name)).fetchall()


def test_spelling_groups_match_reference_sql(session):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abé", [6, 3, 1], k=rng.randint(6, 9))) for _ in range(300)
    ]
    rows = [
        (word,)
        for word in [*words, None, ""]
        for _ in range(rng.choice([1, 2, 2, 20, 200]))
    ]
    occurrences = create_dataframe(session, "word string", rows)
    actual = group_spellings(occurrences).collect()
    assert_same_rows(
        actual, run_reference_sql("spelling_groups", occurrences=occurrences)
    )
    assert any(row.form not in (None, row.root) for row in actual)


def test_conversation_repairs_match_reference_sql(session):
    rng = random.Random(2)
    roles = [
        "user",
        "assistant",
        "user",
        "assistant",
        "system",
        "agent",
        "tool",
        "",
        None,
    ]
    texts = [*(f"Line {i}." for i in range(12)), "Why? \n", "cut", " \t", "", None]
    rows = [
        (rng.randrange(80), *map(rng.choice, ([None, *range(15)], roles, texts)))
        for _ in range(700)
    ]
    turns = create_dataframe(
        session, "conv_id long, turn long, role string, text string", rows
    )
    conversations = session.range(82).toDF("conv_id")
    expected = run_reference_sql(
        "conversation_repairs", turns=turns, conversations=conversations
    )
    assert_same_rows(build_repair_report(turns, conversations).collect(), expected)
