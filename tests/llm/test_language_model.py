from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from carequeue.llm.language_model import (
    LanguageModel,
    count_vocabulary,
    train_language_model,
)
from carequeue.llm.queries import language_model_scores
from carequeue.llm.recurrent import END_SYMBOL, Architecture, Network
from carequeue.llm.words import hash_strings
from tests.building import create_dataframe
from tests.comparing import get_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_rows,
    with_conflicting_columns,
    words,
)

SMALL_ARCHITECTURE = Architecture(hidden=3, classes=2, class_size=4, window=5)


def create_random_network() -> Network:
    num_weights = sum(map(math.prod, SMALL_ARCHITECTURE.shapes))
    return Network(
        SMALL_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.7, num_weights)
    )


def reference_log10_probability(network: Network, symbols: list[int]) -> float:
    """Compute the log10 probability of a sequence by applying the GRU recurrence one symbol at a time."""

    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    state = np.zeros(network.architecture.hidden)
    log_prob = 0.0
    for prev_symbol, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj, hidden_proj = np.split(
            network.input @ network.embedding[prev_symbol], 3
        ), np.split(network.recurrent @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_index, member_index = divmod(symbol, network.architecture.class_size)
        state_with_bias = np.append(state, 1)
        log_prob += math.log10(softmax(network.to_class @ state_with_bias)[class_index])
        log_prob += math.log10(
            softmax(network.to_member[class_index] @ state_with_bias)[member_index]
        )
    return log_prob


def expected_count_based_scores(
    training_texts: list[str | None], text: str | None, counts: Counter | None = None
) -> tuple:
    counts = counts or Counter(
        token
        for training_text in training_texts
        for token in [*words(training_text), None]
    )
    tokens = [*words(text), None]
    total = counts.total()
    base_score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(counts[token] > 0 for token in tokens),
        total,
        pytest.approx(base_score, abs=1e-7),
    )


def test_hidden_state_persists_within_documents_and_resets_between_them():
    rng = random.Random(1)
    network = create_random_network()
    lengths = [0, 1, 4, 5, 6, 12_000, 0, *(rng.randrange(30) for _ in range(700))]
    documents = [
        [*rng.choices(range(1, SMALL_ARCHITECTURE.symbols), k=length), END_SYMBOL]
        for length in lengths
    ]
    actual = network.log_likelihoods(np.concatenate(documents).astype(np.uint16))
    assert actual == pytest.approx(
        [reference_log10_probability(network, document) for document in documents]
    )


def test_backpropagation_matches_finite_differences():
    network = create_random_network()
    batch = [[3, 7, END_SYMBOL, 2, 5], [1, 1, 6, 4, END_SYMBOL]]
    documents = [[3, 7, END_SYMBOL], [2, 5], [1, 1, 6, 4]]

    def compute_loss(weights: np.ndarray) -> float:
        return -math.log(10) * sum(
            reference_log10_probability(Network(SMALL_ARCHITECTURE, weights), document)
            for document in documents
        )

    inputs = np.array([[END_SYMBOL, *sequence[:-1]] for sequence in batch]).T
    gradient, _ = network.gradient(
        inputs,
        np.array(batch).T,
        np.arange(9),
        np.zeros((SMALL_ARCHITECTURE.hidden, 2)),
    )
    deltas = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in deltas
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


# Synthetic corpus in which the word before "and" determines the word after it.
_RNG = random.Random(2)
TRAINING_TEXTS = [
    " ".join(_RNG.choices(["up and down", "left and right"], k=20)) + f" rare{n % 90}"
    for n in range(200)
]
TRAINING_TEXTS += EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(session):
    documents_df = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, enumerate(TRAINING_TEXTS))
    )
    vocabulary = count_vocabulary(
        documents_df, replace(SMALL_ARCHITECTURE, hidden=8, classes=4), head_words=30
    )
    return train_language_model(
        vocabulary, vocabulary.encode(documents_df), shard_tokens=3000
    )


def score_documents(session, model: LanguageModel, rows) -> list:
    return model.score(
        model.vocabulary.encode(
            with_conflicting_columns(create_dataframe(session, DOCUMENTS_SCHEMA, rows))
        )
    ).collect()


def test_counts_are_exact_for_edge_case_rows_and_tail_words(session, model):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *TRAINING_TEXTS[:95], "unseen " * 30_000 + "RARE77"]
        ),
        (None, "up"),
        (4, "one"),
    ]
    scored_rows = score_documents(session, model, rows)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        assert row[1:5] == expected_count_based_scores(
            TRAINING_TEXTS, dict(rows)[row.doc_id]
        )
        assert -math.inf < row.score < 0


def test_score_combines_symbol_and_emission_probabilities(session, model):
    lexicon = model.vocabulary.lexicon.value
    counts = Counter(word for text in TRAINING_TEXTS for word in words(text))

    def get_symbol(word: str) -> int:
        return int(
            lexicon.look_up(
                pa.array([word]), hash_strings(pa.array([word])).view(np.int64)
            )[0][0]
        )

    def emission_probability(word: str) -> float:
        smoothed_counts = [
            count + 1
            for other, count in counts.items()
            if get_symbol(other) == get_symbol(word)
        ]
        return (
            1
            if get_symbol(word) in lexicon.word_symbols
            else (counts[word] + 1) / (sum(smoothed_counts) + 1)
        )

    texts = ["", "up and down rare3", "Rare77 left unseen and right rare8 one"]
    for row, tokens in zip(
        sorted(score_documents(session, model, enumerate(texts))), map(words, texts)
    ):
        expected = reference_log10_probability(
            model.network, [*map(get_symbol, tokens), END_SYMBOL]
        ) + sum(map(math.log10, map(emission_probability, tokens)))
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_model_uses_context_beyond_previous_word(session, model):
    texts = ["up and down left and right " * 5, "up and right left and down " * 5]
    valid_row, swapped_row = sorted(score_documents(session, model, enumerate(texts)))
    assert valid_row.base_score == pytest.approx(swapped_row.base_score)
    assert (
        valid_row.score > valid_row.base_score + 5
        and swapped_row.score < valid_row.score - 10
    )


def test_model_trained_on_empty_corpus_can_score_documents(session):
    empty_df = create_dataframe(session, DOCUMENTS_SCHEMA, [])
    vocabulary = count_vocabulary(empty_df, SMALL_ARCHITECTURE)
    model = train_language_model(vocabulary, vocabulary.encode(empty_df))
    assert score_documents(session, model, []) == []
    [row] = score_documents(session, model, [(1, "any word")])
    assert row == (
        1,
        3,
        0,
        0,
        0.0,
        pytest.approx(-3 * math.log10(SMALL_ARCHITECTURE.symbols)),
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in [*words(texts[doc_id]), None]
    )

    rows = language_model_scores(spark, data_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    assert all(
        row[2:6] == expected_count_based_scores([], texts[row.doc_id], counts)
        for row in rows
    )
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.25 * sum(
        row.n_tokens for row in held_out_rows
    )
