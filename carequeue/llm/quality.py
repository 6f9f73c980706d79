"""Compression-based document quality classifier.

Zstandard dictionaries are trained on passages of good and of bad texts. A document's *advantage* is the number of bytes
that the good dictionaries save over the bad ones, per byte of text. A logistic model, fitted on labelled texts held out
from dictionary training, converts it into the probability that the document is good.

Every passage of a document is compressed independently. Otherwise the compressor would mostly match a long text against
its own earlier content, and the advantage would shrink with document length.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.llm.learning import sigmoid
from carequeue.llm.rows import sample_ids, get_sample_texts
from carequeue.llm.tasks import with_text_metric

_COMPRESSION_LEVEL = 3
_PASSAGE_LENGTH = 1024
# Dictionaries are built from segments of this size, so each label needs at least this much text.
_SEGMENT_BYTES = 256
# A dictionary's training data is about this many times the size of the dictionary.
_PASSAGES_PER_KILOBYTE = 8
# Zstandard fails to train on too few samples, so passages are repeated to reach this minimum.
_MIN_PASSAGES = 12
# Added to each text's length, because a difference of a few bytes is mostly noise for very short texts.
_SMOOTHING_BYTES = 64


@dataclass(frozen=True)
class CompressionDictionaries:
    """Equal numbers of dictionaries trained on ``good`` and ``bad`` text. Averaging over several reduces variance."""

    good: tuple[bytes, ...]
    bad: tuple[bytes, ...]

    def advantages(self, texts: pa.Array) -> np.ndarray:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        passages = [
            text[i : i + _PASSAGE_LENGTH]
            for text in encoded
            for i in range(0, len(text), _PASSAGE_LENGTH)
        ]
        bytes_saved = _mean_compressed_sizes(
            passages, self.bad
        ) - _mean_compressed_sizes(passages, self.good)
        row_indices = np.repeat(np.arange(len(encoded)), -(-lengths // _PASSAGE_LENGTH))
        return np.bincount(row_indices, bytes_saved, len(encoded)) / (
            lengths + _SMOOTHING_BYTES
        )


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries plus logistic coefficients for the intercept, the advantage and the inverse text length."""

    dictionaries: CompressionDictionaries
    calibration: tuple[float, float, float]

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        score_column: str = "score",
    ) -> DataFrame:
        """Add the probability that each document is good, based on its full text.

        Null text is treated as empty, and empty text gets the calibrated score for very short texts. All rows (including
        duplicates) and columns are preserved, except that an existing ``score_column`` is replaced.
        """
        advantage_df = with_text_metric(
            documents, score_column, text_column, self.dictionaries.advantages
        )
        logit = sum(
            coef * feature
            for coef, feature in zip(
                self.calibration, _build_logit_features(score_column, text_column)
            )
        )
        return advantage_df.withColumn(score_column, 1 / (1 + exp(-logit)))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 6000,
    num_dictionaries: int = 3,
    dictionary_kilobytes: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a quality model on up to ``sample_per_label`` documents each of label 1 (good) and label 0 (bad).

    Half of the sampled texts train the dictionaries. The rest are used for calibration, with each class weighted by its
    frequency among all labelled documents. Other label values, null labels and labels with unknown or null ids are
    ignored. Texts are deduplicated, and null text is treated as empty. Warns if either class has too little text. With
    no labels at all, every score is 0.5.
    """
    labels = labels.select(
        *alias_columns(id=id_column, label=col(label_column).cast("int"))
    )
    texts = documents.select(*alias_columns(id=id_column, text=text_column))
    labels = labels.join(texts.select("id"), "id", "left_semi").distinct()
    label_counts = labels.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    bad_ids, good_ids = (
        sample_ids(
            labels.filter(col("label") == label), "id", sample_per_label
        ).withColumn("label", lit(label))
        for label in (0, 1)
    )
    sample = get_sample_texts(texts, bad_ids.unionByName(good_ids), "id", "text")

    is_train = xxhash64("text") < 0
    num_passages = num_dictionaries * dictionary_kilobytes * _PASSAGES_PER_KILOBYTE
    class_passages = [
        _sample_passages(
            sample.filter(is_train & (col("label") == label)), num_passages
        )
        for label in (1, 0)
    ]
    dictionaries = _train_dictionaries(
        class_passages, num_dictionaries, dictionary_kilobytes << 10
    )

    holdout_df = with_text_metric(
        sample.filter(~is_train), "advantage", "text", dictionaries.advantages
    )
    examples = np.array(
        sorted(
            holdout_df.select(
                "label", *_build_logit_features("advantage", "text")
            ).collect()
        )
    ).reshape(-1, 4)
    return QualityModel(
        dictionaries,
        _fit_platt_scaling(
            examples[:, 1:], examples[:, 0].astype(int), np.array(label_counts)
        ),
    )


def _build_logit_features(advantage: str, text: str) -> list[Column]:
    return [
        lit(1.0),
        col(advantage),
        _SMOOTHING_BYTES / (null_as_zero(octet_length(text)) + float(_SMOOTHING_BYTES)),
    ]


def _mean_compressed_sizes(
    passages: list[bytes], dictionaries: tuple[bytes, ...]
) -> np.ndarray:
    sizes = np.zeros(len(passages))
    for dictionary in map(zstandard.ZstdCompressionDict, dictionaries):
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            dictionary,
            write_content_size=False,
            write_dict_id=False,
        )
        sizes += [len(compressor.compress(passage)) for passage in passages]
    return sizes / len(dictionaries)


def _sample_passages(texts: DataFrame, max_passages: int) -> list[bytes]:
    """Sample up to ``max_passages`` passages from any position in the texts."""
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_LENGTH}}}"), 0)
    sample = (
        texts.select(explode(passages).alias("passage"))
        .orderBy(xxhash64(lit(1), "passage"))
        .limit(max_passages)
    )
    return [row.passage.encode() for row in sample.collect()]


def _train_dictionaries(
    class_passages: list[list[bytes]], count: int, size: int
) -> CompressionDictionaries:
    """Train ``count`` dictionaries per class. If either has too little text, all are empty and every advantage is zero."""
    if min(sum(map(len, passages)) for passages in class_passages) < _SEGMENT_BYTES:
        warnings.warn(
            "too little good or bad text for a dictionary, so quality depends on length alone",
            stacklevel=3,
        )
        return CompressionDictionaries((b"",), (b"",))

    def train_for_class(passages: list[bytes]) -> tuple[bytes, ...]:
        oversampled = list(
            islice(cycle(passages), max(len(passages), count * _MIN_PASSAGES))
        )
        splits = (oversampled[start::count] for start in range(count))
        trained = (
            zstandard.train_dictionary(
                size, split, k=_SEGMENT_BYTES, d=6, level=_COMPRESSION_LEVEL
            )
            for split in splits
        )
        return tuple(dictionary.as_bytes() for dictionary in trained)

    return CompressionDictionaries(*map(train_for_class, class_passages))


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, totals: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the coefficients finite for separable classes."""
    counts = np.bincount(labels, minlength=2)
    prior_logit = float(np.log((totals[1] + 1) / (totals[0] + 1)))
    if not counts.all():
        return prior_logit, 0.0, 0.0
    targets = np.array([1 / (counts[0] + 2), (counts[1] + 1) / (counts[1] + 2)])[labels]
    weights = (totals / counts / totals.sum())[labels]
    ridge = np.array([1e-6, 1e-4, 1e-2]) / len(labels)

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ coefs**2 / 2
        )

    coefs = np.array([prior_logit, 0.0, 0.0])
    while True:
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - targets)) + ridge * coefs
        step = np.linalg.solve(
            (features.T * weights * probs * (1 - probs)) @ features + np.diag(ridge),
            gradient,
        )
        candidate = min(
            (coefs - step / 2**halvings for halvings in range(16)), key=loss
        )
        if loss(candidate) > loss(coefs) - 1e-12:
            return tuple(coefs.tolist())
        coefs = candidate
