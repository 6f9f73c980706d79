"""Tests for the toxicity and quality classifiers."""

from __future__ import annotations

import math
import random
import string
import zlib
from dataclasses import astuple
from statistics import mean

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, when

from carequeue.llm.learning import sigmoid
from carequeue.llm.quality import train_quality_model
from carequeue.llm.queries import quality_scores, toxicity_scores
from carequeue.llm.toxicity import train_toxicity_model
from carequeue.llm.unlabelled_risk import risk_slopes
from tests.brute_force import area_under_roc
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
    write_table,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
QUERIES = {"toxic": (toxicity_scores, 5, 0), "quality": (quality_scores, 3, 1)}


def is_held_out(doc_id: int, label: str) -> bool:
    _, num_folds, held_out_fold = QUERIES[label]
    return zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold


def score_texts(session, model, texts: list[str | None]) -> list[float]:
    """Return a score per text, asserting that scoring preserves all columns and rows, including added edge cases and duplicates."""
    rows = [*enumerate(texts), *((None, text) for text in EDGE_CASE_TEXTS * 2)]
    documents_df = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, rows)
    )
    scored_df = model.score(documents_df)
    scored_rows = scored_df.collect()
    assert scored_df.columns == documents_df.columns and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert_same_rows([row[:2] for row in scored_rows], rows)
    score_by_text = {row.text: row.score for row in scored_rows}
    assert score_by_text[None] == score_by_text[""]
    return [score_by_text[text] for text in texts]


@pytest.mark.parametrize(("label", "least_f1"), [("toxic", 0.94), ("quality", 0.99)])
def test_predicts_held_out_labels(spark, label, least_f1):
    data_dir = get_data_dir("sf0.1")
    true_labels = {row["doc_id"]: row[label] for row in read_rows(data_dir, "labels")}
    rows = QUERIES[label][0](spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "documents"))
    assert all(
        row.held_out == is_held_out(row.doc_id, label)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )

    held_out = [
        (true_labels[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    f1 = (
        2
        * sum(y_true & row.predicted for y_true, row in held_out)
        / sum(y_true + row.predicted for y_true, row in held_out)
    )
    assert (
        f1 >= least_f1
        and mean(row.predicted for y_true, row in held_out if not y_true) <= 0.05
    )
    assert (
        area_under_roc([(bool(y_true), row.score) for y_true, row in held_out]) >= 0.95
    )
    assert abs(mean(row.score - y_true for y_true, row in held_out)) <= 0.02


@pytest.mark.parametrize("label", QUERIES)
def test_scores_are_independent_of_held_out_labels_extra_columns_and_row_order(
    session, tmp_path, label
):
    data_dir = get_data_dir("sf0.001")
    document_rows = [
        (row["doc_id"], row["text"])
        for row in reversed(read_rows(data_dir, "documents"))
    ]
    label_rows = [tuple(row.values()) for row in read_rows(data_dir, "labels")]
    flipped_rows = [
        (doc_id, *(value ^ is_held_out(doc_id, label) for value in values))
        for doc_id, *values in label_rows
    ]
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, document_rows)
    write_table(tmp_path, "labels", LABELS_SCHEMA, [*flipped_rows, (-1, None, None)])
    assert_same_rows(
        *(
            QUERIES[label][0](session, input_dir).collect()
            for input_dir in (data_dir, str(tmp_path))
        )
    )


@pytest.mark.parametrize(("label", "score"), [("toxic", 0.0), ("quality", 0.5)])
def test_empty_tables_return_default_scores_or_no_rows(session, tmp_path, label, score):
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    for texts in ([], EDGE_CASE_TEXTS):
        with pytest.warns(UserWarning, match="nothing was learned|too little"):
            scores_df = QUERIES[label][0](
                session,
                write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, enumerate(texts)),
            )
        assert [row.score for row in scores_df.collect()] == [score] * len(texts)


def test_detects_unlabelled_toxicity_even_at_end_of_long_text(session):
    # A fifth of the texts contain synthetic insults. Only a third of those are labelled positive.
    rng = random.Random(9)
    insults = ["zorp", "Quux!", "snarky", "snarkier", "snarkish"]
    texts = [
        " ".join([generate_text(rng, 60), *rng.sample(insults, 2 * (i % 5 == 0))])
        for i in range(900)
    ]
    documents_df = with_conflicting_columns(
        create_dataframe(
            session,
            DOCUMENTS_SCHEMA,
            [*enumerate(texts + EDGE_CASE_TEXTS), (None, "zorp")],
        )
    )
    model = train_toxicity_model(
        documents_df, documents_df.filter("doc_id % 15 = 0 AND doc_id < 900"), prior=0.2
    )

    long_text = generate_text(rng, 50_000)
    scores = score_texts(session, model, [*texts, long_text, f"{long_text} ZORP, quux"])
    assert [score >= 0.5 for score in scores] == [
        *(i % 5 == 0 for i in range(900)),
        False,
        True,
    ]


def test_sharded_training_learns_jointly_predictive_words_and_scores_match_reference(
    session,
):
    # Toxic texts contain twelve synthetic markers and clean texts two, so each marker occurs mostly in clean texts.
    rng = random.Random(3)
    markers = [f"{first}{second}ilk" for first in "mnpqrs" for second in "tuvwx"]
    texts = [
        " ".join([generate_text(rng, 60), *rng.sample(markers, 2 if i % 10 else 12)])
        for i in range(3000)
    ]
    documents_df = create_dataframe(session, DOCUMENTS_SCHEMA, enumerate(texts))
    model = train_toxicity_model(
        documents_df,
        documents_df.filter("doc_id % 20 = 0"),
        prior=0.1,
        shard_bytes=400_000,
    )
    weights = dict(zip(model.cues.to_pylist(), model.weights))

    def reference_score(text: str) -> float:
        tokens = words(text)
        num_passages = math.ceil(len(tokens) / 256)
        passage_sums = [0.0] * num_passages
        for passage, word in {
            (position * num_passages // len(tokens), word)
            for position, word in enumerate(tokens)
        }:
            padded = f"{word.lower().strip(string.punctuation)} "
            passage_sums[passage] += sum(
                weights.get(prefix, 0)
                for prefix in {padded[:length] for length in (3, 4, 5, 6, 7, 32)}
            )
        return 1 / (1 + math.exp(-model.bias - max(passage_sums)))

    long_texts = [", ".join(texts[start : start + 9]).title() for start in range(20)]
    scores = score_texts(session, model, texts + long_texts)
    assert [score >= 0.5 for score in scores[:3000]] == [
        i % 10 == 0 for i in range(3000)
    ]
    assert scores == pytest.approx(list(map(reference_score, texts + long_texts)))


def test_warns_when_positives_are_indistinguishable_from_unlabelled_texts(session):
    documents_df = create_dataframe(
        session, DOCUMENTS_SCHEMA, enumerate(["the same words"] * 200)
    )
    with pytest.warns(UserWarning, match="nothing was learned"):
        model = train_toxicity_model(
            documents_df, documents_df.filter("doc_id < 20"), prior=0.1
        )
    assert score_texts(session, model, ["the same words", "others"]) == pytest.approx(
        [0.1, 0.1], abs=0.02
    )


def test_logistic_risk_gradient_matches_finite_differences():
    logits = np.array([-1, 0.5, -3, -2, 0])
    is_positive = np.arange(5) < 2
    prior = 0.3

    def compute_risk(x: np.ndarray) -> float:
        clean_loss = np.log1p(np.exp(x))
        toxic_loss = np.log1p(np.exp(-x))
        return (
            prior * (toxic_loss - clean_loss)[is_positive].mean()
            + clean_loss[~is_positive].mean()
        )

    numerical_gradient = [
        (compute_risk(logits + delta) - compute_risk(logits - delta)) / 2e-6
        for delta in np.eye(5) * 1e-6
    ]
    assert risk_slopes(logits, is_positive, prior, convex=True) == pytest.approx(
        numerical_gradient
    )


@pytest.mark.parametrize("confirmed_logit", [-1.0, 4.0])
def test_gradient_follows_total_risk_unless_clean_risk_is_negative(confirmed_logit):
    logits = np.array([confirmed_logit, 0.5, -3, -2, 0])
    is_positive = np.arange(5) < 2
    prior = 0.3

    def compute_risk_terms(logits: np.ndarray) -> tuple[float, float]:
        positive_mean = sigmoid(logits[is_positive]).mean()
        unlabelled_mean = sigmoid(logits[~is_positive]).mean()
        return prior * (1 - positive_mean), unlabelled_mean - prior * positive_mean

    is_overfitted = compute_risk_terms(logits)[1] < 0
    objective = (
        (lambda x: -compute_risk_terms(x)[1])
        if is_overfitted
        else (lambda x: sum(compute_risk_terms(x)))
    )
    numerical_gradient = [
        (objective(logits + delta) - objective(logits - delta)) / 2e-6
        for delta in np.eye(5) * 1e-6
    ]
    assert is_overfitted == (confirmed_logit > 0) and risk_slopes(
        logits, is_positive, prior
    ) == pytest.approx(numerical_gradient)


@pytest.mark.parametrize("examples", [24, 600])
def test_quality_score_uses_full_text_with_small_and_large_training_sets(
    session, examples
):
    rng = random.Random(10)

    def generate_spam(length: int) -> str:
        # Synthetic spam: uppercase, with symbols between words.
        return generate_text(rng, length).upper().replace(" ", "$$$ ")

    texts = [
        generate_text(rng, 200) if i % 2 else generate_spam(200)
        for i in range(examples)
    ]
    documents_df = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, enumerate(texts + EDGE_CASE_TEXTS))
    )
    labels_df = documents_df.withColumn(
        "quality", when(col("doc_id") < examples, col("doc_id") % 2)
    )
    model = train_quality_model(documents_df, labels_df.union(labels_df))
    good_score, bad_score = score_texts(
        session,
        model,
        [
            generate_spam(500) + generate_text(rng, 50_000),
            generate_text(rng, 5000) + generate_spam(50_000),
        ],
    )
    assert good_score > 0.7 and bad_score < 0.3

    def compressed_size(text: bytes, dictionary: bytes) -> int:
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(text[offset : offset + 1024]))
            for offset in range(0, len(text), 1024)
        )

    def reference_score(text: bytes) -> float:
        good_size, bad_size = (
            mean(compressed_size(text, dictionary) for dictionary in class_dicts)
            for class_dicts in astuple(model.dictionaries)
        )
        return sigmoid(
            np.dot(model.calibration, [len(text) + 64, bad_size - good_size, 64])
            / (len(text) + 64)
        )

    mixed_texts = [
        generate_text(rng, length) + generate_spam(600 - length) + "é"
        for length in range(0, 600, 50)
    ] + ["", "a"]
    assert score_texts(session, model, mixed_texts) == pytest.approx(
        [reference_score(text.encode()) for text in mixed_texts]
    )


def test_propagates_compressor_errors(session, monkeypatch):
    def raise_zstd_error(*_, **__):
        raise zstandard.ZstdError("out of memory")

    monkeypatch.setattr(zstandard, "train_dictionary", raise_zstd_error)
    with pytest.raises(zstandard.ZstdError):
        quality_scores(session, get_data_dir("sf0.01"))
