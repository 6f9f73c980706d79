"""Test spelling variant grouping against a brute-force pairwise comparison, using synthetic words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import lit

from carequeue.llm.spellings import (
    group_spellings,
    extract_letter_runs,
    letter_vectors,
    near_multisets,
    build_part_masks,
)
from carequeue.session import MAX_BROADCAST_BYTES, TILE_ROWS
from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain import spelling_groups


def occurrences(session, counts: dict):
    return create_dataframe(
        session, "word string", [(word,) for word in Counter(counts).elements()]
    )


@pytest.mark.parametrize("parts", [3, 6, 9])
def test_each_bit_is_set_in_exactly_one_part_mask(parts):
    assert all(
        sum(mask >> bit & 1 for mask in build_part_masks(parts)) == 1
        for bit in range(64)
    )


@pytest.mark.parametrize(
    ("parts", "limits"), [(6, {}), (3, {TILE_ROWS: 7, MAX_BROADCAST_BYTES: 0})]
)
def test_dense_vocabulary_matches_brute_force(session, parts, limits):
    rng = random.Random(parts)
    isolated_session = session.newSession()
    for limit, value in limits.items():
        isolated_session.conf.set(limit.key, value)
    words = (
        "".join(rng.choices("abcéÿ😀\0", [9, 9, 4, 2, 1, 1, 1], k=rng.randint(1, 6)))
        for _ in range(1500)
    )
    counts = {word: rng.choice([1, 2, 2, 3, 20, 30, 200]) for word in words}
    actual = group_spellings(
        occurrences(isolated_session, counts), least_letters=2, parts=parts
    ).collect()
    assert_same_rows(actual, spelling_groups(counts, least_letters=2))
    assert any(row.form not in (None, row.root) for row in actual)


def test_large_anagram_classes_are_linked_only_at_edit_distance_one(session):
    counts = {
        "".join(letters): 2
        for word in ("abcdef", "abcdeg", "abcde")
        for letters in permutations(word)
    }
    actual = group_spellings(occurrences(session, counts), least_letters=5).collect()
    assert Counter((len(row.word), row.n_near) for row in actual) == {
        (6, 2): 1440,
        (5, 12): 120,
    }


def test_signatures_prune_most_candidate_pairs(session):
    rng = random.Random(2)
    multisets = {"".join(sorted(rng.choices("abcdefghijkl", k=8))) for _ in range(2000)}
    vectors = letter_vectors(
        create_dataframe(session, "letters string", [(text,) for text in multisets])
    )
    candidate_pairs = [
        frozenset(row)
        for row in near_multisets(vectors, 6)
        .select("one.letters", "other.letters")
        .collect()
    ]
    deletion_variants = {
        text: {text[:i] + text[i + 1 :] for i in range(8)} for text in multisets
    }
    expected_pairs = {
        frozenset(pair)
        for pair in combinations(multisets, 2)
        if deletion_variants[pair[0]] & deletion_variants[pair[1]]
    }
    assert expected_pairs <= set(candidate_pairs) and len(set(candidate_pairs)) == len(
        candidate_pairs
    ) < 2 * len(expected_pairs)


def test_handles_ties_thresholds_and_very_long_words(session):
    long_word = "ab" * 2000 + "x" * 30_000
    counts = {
        "receive": 20,
        "deceive": 20,
        "peceive": 2,
        "receivé": 3,
        "recieve": 2,
        "receives": 1,
        "eceive": 9,
    }
    counts |= {long_word: 20, long_word[1:]: 2, long_word[:-1]: 2, None: 5, "": 5}
    actual = {
        row.word: row[1:]
        for row in group_spellings(occurrences(session, counts)).collect()
    }
    assert actual == {
        "receive": (None, "receive", 20, 3, None),
        "deceive": (None, "deceive", 20, 2, None),
        "peceive": ("deceive", "deceive", 2, 2, 20),
        "receivé": (None, "receivé", 3, 1, None),
        "recieve": (None, "recieve", 2, 0, None),
        long_word: (None, long_word, 20, 2, None),
        long_word[1:]: (long_word, long_word, 2, 1, 20),
        long_word[:-1]: (long_word, long_word, 2, 1, 20),
    }


def test_extracts_letter_runs_from_edge_case_and_duplicate_rows(session):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ÉTÉS×2 DON'T Straße"),
        (20, "ÉTÉS×2 DON'T Straße"),
        (None, "Nobody"),
    ]
    runs_df = extract_letter_runs(
        with_conflicting_columns(create_dataframe(session, DOCUMENTS_SCHEMA, rows)),
        least_letters=4,
    )
    assert_same_rows(
        runs_df.collect(),
        [(7, "x" * 70_000), (None, "nobody"), *[(20, "ÉtÉs×"), (20, "straße")] * 2],
    )


def test_handles_empty_input_and_conflicting_columns(session):
    df = with_conflicting_columns(occurrences(session, {"abcdefg": 2})).withColumn(
        "n", lit("clash")
    )
    assert [tuple(row) for row in group_spellings(df).collect()] == [
        ("abcdefg", None, "abcdefg", 2, 0, None)
    ]
    assert group_spellings(df.limit(0)).collect() == []
