"""Test the compression classifier against per-passage compression and a calibration grid search on synthetic text."""

from __future__ import annotations

import math
import random
from itertools import product
from statistics import mean

import numpy as np
import pytest
import zstandard

from carequeue.llm.quality import _fit_platt_scaling, train_quality_model
from tests.building import create_dataframe
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def compressed_size(text: bytes, dictionary: bytes) -> int:
    options = dict(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    passages = (text[start : start + 1024] for start in range(0, len(text), 1024))
    return sum(
        len(zstandard.ZstdCompressor(level=3, **options).compress(passage))
        for passage in passages
    )


def test_scores_match_reference_computed_from_compressed_sizes(session):
    rng = random.Random(3)
    alphabets = ["wxyz", "abcd"]
    train_texts = [
        generate_text(rng, 300, alphabets[doc_id % 2]) for doc_id in range(60)
    ]
    labels = create_dataframe(
        session,
        "doc_id long, quality int",
        [(doc_id, doc_id % 2) for doc_id in range(60)],
    )
    model = train_quality_model(
        create_dataframe(session, DOCUMENTS_SCHEMA, enumerate(train_texts)),
        labels,
        dictionary_kilobytes=4,
    )

    def reference_score(text: str | None) -> float:
        data = (text or "").encode()
        class_dictionaries = (model.dictionaries.good, model.dictionaries.bad)
        good_size, bad_size = (
            mean(compressed_size(data, dictionary) for dictionary in dictionaries)
            for dictionaries in class_dictionaries
        )
        intercept, size_diff_coef, inverse_length_coef = model.calibration
        return 1 / (
            1
            + math.exp(
                -intercept
                - (size_diff_coef * (bad_size - good_size) + inverse_length_coef * 64)
                / (len(data) + 64)
            )
        )

    texts = [
        *(
            generate_text(rng, size, alphabet)
            for size in (5000, 200, 1)
            for alphabet in (*alphabets, "abyzé")
        ),
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        row.score
        for row in model.score(
            create_dataframe(session, DOCUMENTS_SCHEMA, enumerate(texts))
        )
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        scores == pytest.approx(list(map(reference_score, texts)))
        and scores[0] < 0.5 < scores[1]
    )


def test_platt_scaling_finds_local_minimum_of_log_loss():
    rng = np.random.default_rng(4)
    labels = np.repeat([0, 1], [150, 50])
    features = np.column_stack(
        [np.ones(200), rng.normal(labels - 0.5), rng.random(200)]
    )

    def weighted_log_loss(coefficients: np.ndarray) -> float:
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        smoothed_labels = np.where(labels, 51 / 52, 1 / 152)
        losses = -smoothed_labels * np.log(probabilities) - (
            1 - smoothed_labels
        ) * np.log(1 - probabilities)
        return 0.2 * losses[labels == 0].mean() + 0.8 * losses[labels == 1].mean()

    fitted = np.array(
        _fit_platt_scaling(features, labels, totals=np.array([2000, 8000]))
    )
    assert all(
        weighted_log_loss(fitted) <= weighted_log_loss(fitted + delta)
        for delta in product([-0.05, 0, 0.05], repeat=3)
    )
