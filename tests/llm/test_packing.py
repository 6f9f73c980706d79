from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carequeue.llm import tokenizing
from carequeue.llm.packing import (
    TOKEN_ID_DTYPE,
    Capacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from carequeue.llm.queries import packing_plan, build_packing_plan
from carequeue.llm.tokenizing import WordCachingEncoder, read_tokenizer
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x1c\x85\u00a0\u2003\u2028\u3000<'.é1漢😀",
    "the",
    "'s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> WordCachingEncoder:
    return WordCachingEncoder(read_tokenizer())


def expected_pieces(
    tokenizer: Tokenizer, rows: list[tuple], max_tokens: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -max_tokens))):
            start = max(0, end - max_tokens)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def validate_and_group_sequences(rows: list, capacity: Capacity) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within all capacity limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for lengths in (
        np.array([piece.length for piece in pieces]) for pieces in sequences.values()
    ):
        assert (
            [lengths.sum(), len(lengths), lengths @ lengths] <= capacity.limits
        ).all()
    return sequences


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    for seed in range(4):
        text = generate_text(random.Random(seed), 600)
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize(
    ("lengths", "capacity", "sequences"),
    [
        ([7, 4, 4, 2], Capacity(10), [0, 1, 1, 1]),
        ([7, 4, 4, 2], Capacity(10, documents=2), [0, 1, 1, 0]),
        ([7, 3, 3, 1], Capacity(10, attention=50), [0, 1, 1, 0]),
        ([7, 4, 4, 2], Capacity(10, weights=(1e-6, 1e-6, 1)), [0, 1, 1, 0]),
        (
            [7, 4, 4, 2],
            Capacity(10, rule="dot_product", weights=(1, 1, 1)),
            [0, 1, 1, 0],
        ),
        ([6, 6, 4], Capacity(10), [0, 1, 0]),
        ([12, 9, 1], Capacity(10, attention=50), [0, 1, 2]),
    ],
)
def test_capacity_limits_weights_and_rule_affect_placement(
    lengths, capacity, sequences
):
    assert pack_best_fit(np.array(lengths), capacity)[0].tolist() == sequences


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_edge_case_rows_are_packed_at_correct_offsets(session, tokenizer, rule):
    rng = random.Random(11)
    capacity = Capacity(64, documents=4, rule=rule)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * length for length in (62, 63, 64, 127, 128)),
        generate_text(rng, 20_000),
    ]
    rows = [
        *enumerate(texts + [generate_text(rng, rng.randrange(50)) for _ in range(200)]),
        *[(None, "again")] * 100,
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_dataframe(session, DOCUMENTS_SCHEMA, rows)),
        capacity.tokens,
        end_id=2,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).withColumn("offset", pieces_df.start),
        capacity,
        shard_pieces=300,
    )

    actual = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in actual], expected_pieces(tokenizer, rows, capacity.tokens)
    )
    assert {(row.turn, row.shard) for row in actual} == {("clash", "clash")}
    assert sorted(assemble_sequences(packed_df).collect()) == [
        (
            sequence_id,
            b"".join(piece.ids for piece in pieces),
            [piece.length for piece in pieces],
        )
        for sequence_id, pieces in sorted(
            validate_and_group_sequences(actual, capacity).items()
        )
    ]


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_matches_brute_force_over_open_sequences(rule):
    rng = random.Random(6)
    capacity = Capacity(
        64, documents=4, attention=2048, weights=(1, 0.5, 0.25), rule=rule
    )
    lengths = sorted((rng.randint(1, 45) for _ in range(400)), reverse=True)
    remaining_by_sequence = {}
    expected = []

    def weighted_dot(left: list[int], right: list[int]) -> float:
        terms = zip(capacity.weights, left, right, (64, 4, 2048))
        return sum(weight * a * b / limit**2 for weight, a, b, limit in terms)

    def placement_cost(remaining: list[int], demand: list[int]) -> float:
        residual = [free - used for free, used in zip(remaining, demand)]
        return (
            weighted_dot(residual, residual)
            if rule == "residual_norm"
            else -weighted_dot(remaining, demand)
            / math.sqrt(weighted_dot(remaining, remaining))
        )

    for piece_index, length in enumerate(lengths):
        demand = [length, 1, length**2]
        candidates = [
            (placement_cost(remaining, demand), sequence_id)
            for sequence_id, remaining in remaining_by_sequence.items()
            if all(map(int.__ge__, remaining, demand))
        ]
        best_id = min(candidates, default=(0, piece_index))[1]
        remaining = remaining_by_sequence.get(best_id, [64, 4, 2048])
        expected.append((best_id, 64 - remaining[0]))
        remaining_by_sequence[best_id] = [
            free - used for free, used in zip(remaining, demand)
        ]
    assert list(zip(*pack_best_fit(np.array(lengths), capacity))) == expected


def test_very_short_documents_fill_their_sequences(session):
    documents = session.range(10_240).selectExpr(
        "id AS doc_id", "'one two three' AS text"
    )
    assert build_packing_plan(documents).select("sequence_id").distinct().count() == 40


def test_assemble_sequences_handles_nulls_and_empty_input(session):
    rows = [
        (1, 1, 1, b"bbbb"),
        (1, None, 1, b"aaaa"),
        (1, 2, None, None),
        (None, 0, 1, b"cccc"),
    ]
    packed_df = create_dataframe(
        session, "sequence_id long, offset long, length long, ids binary", rows
    )
    assert assemble_sequences(packed_df).collect() == [(1, b"aaaabbbb", [1, 1, None])]
    assert assemble_sequences(packed_df.limit(0)).collect() == []


def test_pack_pieces_handles_empty_input_and_treats_null_length_as_zero(session):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                create_dataframe(session, DOCUMENTS_SCHEMA, []), 8, end_id=2
            )
        ).collect()
        == []
    )
    packed_df = pack_pieces(
        create_dataframe(session, "length int", [(None,), (3,)]), Capacity(3)
    )
    assert_same_rows(packed_df.collect(), [(3, 0, 0), (None, 0, 3)])


def test_sample_data_sequence_count_is_near_lower_bound(spark, tokenizer):
    data_dir = get_data_dir("sf0.01")
    texts = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = expected_pieces(tokenizer, texts, 1024)
    actual = packing_plan(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert len(validate_and_group_sequences(actual, Capacity())) <= 1.005 * math.ceil(
        sum(row.length for row in actual) / 1024
    )
