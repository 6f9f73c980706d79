from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from carequeue.llm import jaccard, shingles
from carequeue.llm.jaccard import JaccardConfig, jaccard_components
from carequeue.llm.queries import near_copy_groups
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(
    texts: dict[int, str | None], rule: JaccardConfig
) -> list[tuple]:
    def build_shingle_set(text: str | None) -> set:
        tokens, width = words(text), rule.shingle_words
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = {doc_id: build_shingle_set(text) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= rule.threshold * (
            len(left) + len(right) - overlap
        )

    components = find_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


def generate_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(3)

    def mutate(text: str, num_edits: int) -> str:
        tokens = text.split()
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = rng.choice(
                ["odd", f"new{rng.random()}"]
            )
        return " ".join(tokens)

    numbers = [str(number) for number in range(400)]
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    variant = mutate(base_text, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two",
        "two one",
        long_text,
        mutate(long_text, 50),
        long_text[: len(long_text) // 2],
    ]
    texts += [generate_text(rng, 40)] * 90
    texts += [
        mutate(rng.choice([base_text, variant]), rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    texts += [" ".join(numbers[start : start + 40]) for start in range(0, 120, 2)]
    # Pairs with similarity exactly at each threshold, and just below it.
    texts += [
        " ".join(numbers[200 + 20 * k : 200 + 20 * k + n])
        for k in range(8)
        for n in (5 + k, 6 + k)
    ]
    return dict(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))


@pytest.mark.parametrize(
    "rule",
    [
        JaccardConfig(tile_shingles=9000),
        JaccardConfig(3, Fraction(9, 10), orders=5, tile_shingles=4000),
    ],
)
def test_components_match_brute_force_regardless_of_partitioning(
    session, monkeypatch, rule
):
    monkeypatch.setattr(shingles, "_RANGE_BYTES", 35_000)
    monkeypatch.setattr(shingles, "_FAN_OUT", rule.orders)
    texts = generate_edge_case_texts()
    duplicate_rows = [
        *list(texts.items())[:30],
        *((doc_id, None) for doc_id in list(texts)[30:40]),
        (None, "one two"),
    ]
    documents_df = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, [*texts.items(), *duplicate_rows])
    )
    expected = brute_force_clusters(texts, rule)
    assert 50 < len({component for *_, component in expected}) < len(texts) - 150
    assert_same_rows(jaccard_components(documents_df, rule).collect(), expected)


def test_tile_growth_reduces_shuffled_rows_for_templated_texts_without_losing_edges(
    session, monkeypatch
):
    rng = random.Random(4)
    config = JaccardConfig(tile_shingles=9000)
    row_counts = []
    original_in_tile_pairs = jaccard.in_tile_pairs
    passages = [generate_text(rng, 30) for _ in range(16)]
    texts = {
        doc_id: " ".join(sorted(rng.sample(passages, 6))) + f" end{doc_id}"
        for doc_id in range(800)
    }
    texts |= {-doc_id: texts[doc_id].partition(" ")[2] for doc_id in range(1, 200)}

    def spy_in_tile_pairs(*args):
        row_counts.append((paired_df := original_in_tile_pairs(*args)).count())
        return paired_df

    monkeypatch.setattr(jaccard, "in_tile_pairs", spy_in_tile_pairs)
    documents_df = create_dataframe(session, DOCUMENTS_SCHEMA, texts.items())
    expected = brute_force_clusters(texts, config)
    for max_growth in (jaccard._MOST_GROWTH, 1):
        monkeypatch.setattr(jaccard, "_MOST_GROWTH", max_growth)
        assert_same_rows(jaccard_components(documents_df, config).collect(), expected)
    _, rows_with_growth, _, rows_without_growth = row_counts
    assert rows_with_growth < rows_without_growth / 5


def test_empty_input_returns_no_components(session):
    assert (
        jaccard_components(create_dataframe(session, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardConfig(threshold=Fraction(0))


def test_sample_data_matches_reference_sql(session):
    data_dir = get_data_dir("sf0.01")
    assert_matches_reference_sql(
        near_copy_groups(session, data_dir), "near_copy_groups", data_dir, "documents"
    )


def test_each_additional_ordering_prunes_more_candidate_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    verified_counts = {1: 0, 2: 0, 3: 0}
    # All sets start with the same shingle, so the first ordering prunes no pairs.
    shingle_sets = [
        np.append(0, 1 + rng.permutation(300)[:49]).astype(np.uint64) for _ in range(60)
    ]
    members = [
        jaccard._GroupMember((0, 0, 0), doc_id, 50, 11, shingle_set)
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]

    def count_verified_pairs(
        rule: JaccardConfig, overlaps: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        verified_counts[rule.orders] += len(overlaps)
        return overlaps < 0

    monkeypatch.setattr(JaccardConfig, "links", count_verified_pairs)
    for num_orderings in verified_counts:
        assert (
            list(
                jaccard._find_spanning_links(
                    members, JaccardConfig(orders=num_orderings)
                )
            )
            == []
        )
    assert (
        verified_counts[1] == 60 * 59 // 2
        and verified_counts[1] > 1.1 * verified_counts[2] > 1.2 * verified_counts[3]
    )
