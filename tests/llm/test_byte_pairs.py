"""Tests for byte-pair encoding against a naive merge loop and the `tokenizers` library, whose vocabulary files it reads."""

from __future__ import annotations

import hashlib
import json
import os
import random
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carequeue.llm.byte_pairs import (
    Encoder,
    decode_texts,
    encode_texts,
    merge_symbols,
    read_vocabulary,
)
from carequeue.llm.queries import token_round_trips
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    read_rows,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TRICKY = [
    "it's 'S we'll've ''d",
    "a<|endoftext|> <|endoftext|><|endoftext|",
    "a  \n b  　c  ",
    "1²3 ½x٣",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.integers(0, 2), max_size=40), st.randoms(use_true_random=False))
@settings(max_examples=300, deadline=None)
def test_merge_symbols_matches_naive_merge_loop(symbols, rng):
    merges = {}
    for merged_id in range(3, 30):
        merges.setdefault(
            (rng.randrange(min(merged_id, 8)), rng.randrange(min(merged_id, 8))),
            (merged_id, merged_id),
        )
    expected = list(symbols)
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(expected))
        if pair in merges
    ]:
        (_, merged_id), index = min(candidates)
        expected[index : index + 2] = [merged_id]
    assert merge_symbols(symbols, merges) == expected


def test_encoding_matches_reference_on_mixed_unicode(vocabulary, library):
    rng = random.Random(0)
    rare_chars = [
        chr(code_point)
        for code_point in range(1, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    common_fragments = [
        *" \n\t\x1c\x85'.a1é",
        "'s",
        "'ll",
        "  ",
        " the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(common_fragments, k=4))
        + f"{char}'s{char}"
        + rng.choice(common_fragments)
        for char in rare_chars
    ]
    small_cache_encoder = Encoder(vocabulary, remembered_bytes=5000)
    encoded = small_cache_encoder.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]
    assert (
        vocabulary.decode(encoded).to_pylist() == texts
        and len(small_cache_encoder) < 50
    )


def test_round_trip_preserves_columns_and_text_for_edge_case_and_duplicate_rows(
    session, vocabulary, library
):
    texts = [*EDGE_CASE_TEXTS, *TRICKY, "word " * 60_000]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    documents_df = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, rows)
    ).selectExpr("*", "'clash' AS ids")
    result_df = decode_texts(
        encode_texts(documents_df, vocabulary), vocabulary, text_column="decoded"
    )
    assert result_df.columns == [*documents_df.columns, "decoded"]
    actual = [(row.doc_id, tuple(row.ids), row.decoded) for row in result_df.collect()]
    assert_same_rows(
        actual,
        [
            (doc_id, tuple(encode_with_reference(library, text)), text or "")
            for doc_id, text in rows
        ],
    )
    assert (
        decode_texts(
            encode_texts(documents_df.limit(0), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decoding_matches_reference_on_arbitrary_ids(session, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(400)
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])]
    decoded_df = decode_texts(
        create_dataframe(session, "id long, ids array<long>", rows), vocabulary
    )
    expected = {
        row_id: library.decode(ids, skip_special_tokens=False)
        for row_id, ids in enumerate(id_lists)
    }
    assert {row.id: row.text for row in decoded_df.collect()} == expected | {
        -1: "",
        -2: "a",
    }


def test_ignores_truncation_and_rejects_non_byte_level_vocabulary(tmp_path, library):
    tokenizer_config = json.loads(
        (TOKENIZER_DIR / "byte_bpe_50k.json").read_bytes()
    ) | {"truncation": {"max_length": 2}}
    (tmp_path / "short.json").write_text(json.dumps(tokenizer_config))
    encoded = read_vocabulary(str(tmp_path / "short.json")).encoder.encode(
        pa.array(TRICKY)
    )
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in TRICKY
    ]
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_query_matches_reference_digests_without_shuffle(session, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = get_data_dir("sf0.01")
    encoded = {
        row["doc_id"]: encode_with_reference(library, row["text"])
        for row in read_rows(data_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    ]
    result_df = token_round_trips(session, data_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("encode(") == 1
    )
    assert_same_rows(result_df.collect(), expected)
