"""Test conversation repair against a brute-force search over edits, using synthetic, deliberately malformed turns."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from carequeue.llm.queries import build_repair_report
from carequeue.llm.repair import repair_conversations, compute_repair_digests
from carequeue.llm.repair_tables import (
    FINAL_VECTOR,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    block_tables,
)
from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain import VALID_ROLE_PATTERN, brute_force_conversation_repair

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]


def generate_random_turns(rng: random.Random, count: int) -> list[tuple]:
    roles = rng.choices(
        [*ROLES, "summary", "User", "", None], [2, 8, 8, 1, 1, 1, 1, 1], k=count
    )
    endings = rng.choices([".", "? \n", "!", "", ". "], k=count)
    texts = [f"Line {rng.randrange(2 * count)}{ending}" for ending in endings]
    texts = [
        text if rng.random() < 0.9 else rng.choice([None, "", " \t\r"])
        for text in texts
    ]
    turns = [
        rng.choice([None, 0, turn + 3]) if rng.random() < 0.1 else turn
        for turn in range(count)
    ]
    rows = list(zip(turns, roles, texts))
    return rows + rng.sample(rows, count // 8)


def summary(repair) -> list[tuple]:
    return repair.report.join(compute_repair_digests(repair.edits), "conv_id").collect()


@pytest.mark.parametrize(
    ("costs", "length"),
    [(EditCosts(), 4), (EditCosts(), 3), (EditCosts(1, 1, 1, 0), 2)],
)
def test_block_tables_match_brute_force_for_all_short_symbol_sequences(costs, length):
    tables = block_tables(costs, length)
    for symbols in (
        sequence
        for count in range(5)
        for sequence in product(range(UNUSABLE + 1), repeat=count)
    ):
        texts = [
            "" if symbol == UNUSABLE else f"{i}{'.' * (symbol < TRUNCATED)}"
            for i, symbol in enumerate(symbols)
        ]
        rows = [
            (turn, ROLES[symbol % TRUNCATED], texts[turn])
            for turn, symbol in enumerate(symbols)
        ]
        cost, edits = tables.trace(
            np.array(symbols, np.int8), START, FINAL_VECTOR, True
        )
        assert (
            cost,
            "".join(edit.initial for edit in edits),
        ) == brute_force_conversation_repair(rows, costs)[5:7]


@pytest.mark.parametrize(
    ("costs", "segment_rows"),
    [(EditCosts(), 1000), (EditCosts(), 5), (EditCosts(5, 2, 3, 4), 1)],
)
def test_malformed_conversations_match_brute_force_for_any_segment_size(
    session, costs, segment_rows
):
    rng = random.Random(segment_rows)
    conversations = {
        conv_id: generate_random_turns(rng, rng.choice([1, 2, 5, 9, 30]))
        for conv_id in range(150)
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ] + [(None, 0, "user", "Lost.")]
    turns = with_conflicting_columns(
        create_dataframe(session, TURNS_SCHEMA, rows)
    ).withColumn("position", lit("clash"))
    expected = [
        (conv_id, *brute_force_conversation_repair(conv_rows, costs))
        for conv_id, conv_rows in conversations.items()
    ]
    assert_same_rows(
        summary(repair_conversations(turns, costs, segment_rows=segment_rows)), expected
    )


def test_skewed_conversation_is_segmented_and_well_formed_after_repair(
    session, cramped
):
    rows = [(1, *row) for row in generate_random_turns(random.Random(0), 3000)] + [
        (2, 0, "user", "x" * 500_000)
    ]
    segmented_repair = repair_conversations(
        create_dataframe(cramped, TURNS_SCHEMA, rows), segment_rows=64
    )
    assert_same_rows(
        summary(segmented_repair),
        summary(
            repair_conversations(
                create_dataframe(session, TURNS_SCHEMA, rows), block_rows=1
            )
        ),
    )
    turns = sorted(segmented_repair.turns().filter("conv_id = 1").collect())
    assert [row.turn for row in turns] == list(range(len(turns))) and len(turns) > 2000
    assert VALID_ROLE_PATTERN.fullmatch("".join(row.role[0] for row in turns))


def test_edits_record_the_operation_applied_to_each_row(session):
    rows = [
        (7, 0, "assistant", "Hello."),
        (7, 1, "user", "Why?"),
        (7, 1, "user", "Why?"),
        (7, 4, "tool", "Because"),
    ]
    edits = (
        repair_conversations(create_dataframe(session, TURNS_SCHEMA, rows))
        .edits.orderBy("step")
        .drop("conv_id", "step")
    )
    assert [tuple(row) for row in edits.collect()] == [
        ("I", "user", "", None, None, None),
        ("K", "assistant", "Hello.", 0, "assistant", None),
        ("K", "user", "Why?", 1, "user", None),
        ("D", "user", "Why?", 1, "user", "duplicate"),
        ("R", "assistant", "Because", 4, "tool", "truncated"),
    ]


def test_empty_conversation_needs_no_repair(session):
    empty_turns = create_dataframe(session, TURNS_SCHEMA, [])
    conversations = create_dataframe(session, "conv_id long", [(3,), (3,)])
    assert build_repair_report(empty_turns, conversations).collect() == [
        (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
