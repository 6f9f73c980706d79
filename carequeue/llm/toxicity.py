"""Positive-unlabelled toxicity classifier, trained from confirmed toxic texts, unlabelled text and a class prior.

No negative labels are needed. The model's features, called *cues*, are words and word prefixes. Each text is split
into passages and takes the maximum passage score, so long texts neither dilute abuse nor accumulate weak cues.

Documents are hash-partitioned into size-bounded shards, each with a subset of the confirmed documents. Every shard
minimizes the non-negative positive-unlabelled risk over all cues, and the per-shard classifiers are averaged.
"""

from __future__ import annotations

import math
import string
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.llm.learning import sigmoid
from carequeue.llm.rows import sample_ids, store
from carequeue.llm.tasks import (
    CHUNK_BYTES,
    map_shards,
    lengths_to_offsets,
    iter_chunk_slices,
    sorted_distinct,
    with_text_metric,
)
from carequeue.llm.unlabelled_risk import FeatureHits, minimize_risk
from carequeue.llm.words import split_words
from carequeue.sources.scratch import ScratchScope

# Prefix lengths taken from each word after appending a space. The longest prefix is usually the whole word.
_CUE_LENGTHS = (3, 4, 5, 6, 7, 32)
_PASSAGE_WORDS = 256
# Per-row memory overhead in a task, excluding the text itself.
_BYTES_PER_ROW = 64
# Weights are summed as integer multiples of this unit, so the result does not depend on summation order.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with a non-negative weight per cue. The bias is the logit of a text with no cues."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        score_column: str = "score",
    ) -> DataFrame:
        """Add a toxicity score from 0 to 1 for each full text. A score of 0.5 or more means toxic.

        Null and empty texts have no cues and get the lowest score. All rows are preserved, including duplicates, and
        empty input gives empty output. Existing columns are unchanged, except that ``score_column`` is overwritten.
        """
        return with_text_metric(documents, score_column, text_column, self._scores)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            find_cues(texts, self.cues).heaviest(self.weights)[0] + self.bias
        )


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 20_000,
    min_confirmed_per_shard: int = 800,
    shard_bytes: int = 24 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model using the documents listed in ``confirmed`` as positives and every row as unlabelled text.

    ``prior`` is the fraction of all rows that are toxic. At most ``max_confirmed`` confirmed ids are sampled, which
    bounds the model size because only their cues can get a weight. Each shard holds about ``shard_bytes`` of
    unlabelled text and at least roughly ``min_confirmed_per_shard`` confirmed texts, or all of them if there are fewer.

    Duplicate rows count separately, rows with a null id are unlabelled, and null texts are treated as empty. With no
    confirmed texts, every score is 0. If no cue distinguishes them from the rest, all scores are equal. Both cases
    emit a warning.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    texts = documents.select(
        *alias_columns(id=id_column, text=coalesce(text_column, lit("")))
    )
    confirmed = confirmed.select(col(id_column).alias("id")).join(
        texts.select("id"), "id", "left_semi"
    )
    with ScratchScope() as scope:
        sampled_ids = store(sample_ids(confirmed, "id", max_confirmed), "confirmed-ids")
        model = ToxicityModel(pa.array([], pa.string()), np.empty(0), -np.inf)
        if prior and (num_sampled := sampled_ids.count()):
            num_shards = math.ceil(
                texts.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0]
                / shard_bytes
            )
            num_replicas = min(
                num_shards,
                math.ceil(num_shards * min_confirmed_per_shard / num_sampled),
            )
            model = _train_and_average(
                _assign_shards(texts, sampled_ids, num_shards, num_replicas),
                num_shards,
                prior,
            )
        scope.keep_only()
    if not len(model.cues):
        warnings.warn(
            "nothing was learned from the confirmed texts, so all toxicity scores are equal",
            stacklevel=2,
        )
    return model


def find_cues(texts: pa.Array, cues: pa.Array) -> FeatureHits:
    """Return the cue hits of each passage. Words are deduplicated per passage, so repetition adds no hits."""
    words = split_words(texts)
    cue_ids = (
        pc.index_in(_expand_cue_forms(words.distinct), cues)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_CUE_LENGTHS), -1)
        .copy()
    )
    cue_ids[1:][cue_ids[1:] == cue_ids[:-1]] = -1
    positions = np.flatnonzero((cue_ids >= 0).any(axis=0)[words.codes])
    rows = words.rows[positions]

    passage_counts = np.maximum(1, -(-words.counts // _PASSAGE_WORDS))
    offsets = lengths_to_offsets(passage_counts)
    passage_ids = (
        offsets[rows]
        + (positions - lengths_to_offsets(words.counts)[rows])
        * passage_counts[rows]
        // words.counts[rows]
    )
    passage_word_keys = sorted_distinct(
        passage_ids * len(words.distinct) + words.codes[positions]
    )
    passage_ids, word_codes = np.divmod(passage_word_keys, len(words.distinct))
    word_cue_ids = cue_ids.T.copy()[word_codes]
    hit_counts = np.bincount(
        passage_ids, (cue_ids >= 0).sum(axis=0)[word_codes], offsets[-1]
    ).astype(np.int64)
    return FeatureHits(word_cue_ids[word_cue_ids >= 0], hit_counts, passage_counts)


def _expand_cue_forms(words: pa.Array) -> pa.Array:
    """Return the prefixes of all normalized words, in one block per cue length, shortest first."""
    normalized = pc.ascii_trim(pc.utf8_lower(words), string.punctuation).cast(
        pa.string()
    )
    space_terminated = pc.binary_join_element_wise(normalized, "", " ")
    return pa.concat_arrays(
        [
            pc.utf8_slice_codeunits(space_terminated, 0, length)
            for length in _CUE_LENGTHS
        ]
    )


def _assign_shards(
    texts: DataFrame, sampled_ids: DataFrame, num_shards: int, num_replicas: int
) -> DataFrame:
    """Assign each text to one ``shard`` as unlabelled, and sampled texts to ``num_replicas`` shards as ``confirmed``.

    The sample is bounded in size, so it can be broadcast.
    """

    def shard_id(salt: str, offset: Column) -> Column:
        return (
            (pmod(xxhash64(lit(salt), "id", "text"), lit(num_shards)) + offset)
            % num_shards
        ).cast("int")

    unlabelled = texts.select(
        *alias_columns(shard=shard_id("unlabelled", lit(0)), confirmed=lit(False)),
        "text",
    )
    toxic = texts.join(broadcast(sampled_ids), "id").withColumn(
        "use", explode(sequence(lit(1), lit(num_replicas)))
    )
    return unlabelled.union(
        toxic.select(shard_id("confirmed", col("use")), lit(True), "text")
    )


def _train_and_average(
    sharded_df: DataFrame, num_shards: int, prior: float
) -> ToxicityModel:
    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, prior)

    weights_by_cue = map_shards(
        sharded_df, "shard", num_shards, train, "cue string, weight long"
    ).groupBy("cue")
    totals = store(
        weights_by_cue.agg(*alias_columns(weight=F.sum("weight"), shards=count("*"))),
        "cue-weights",
    )
    bias_sum, num_models = (
        totals.filter(col("cue").isNull())
        .agg(null_as_zero(F.sum("weight")), null_as_zero(F.sum("shards")))
        .first()
    )
    cue_totals = totals.dropna().toArrow().sort_by("cue")
    scale = _WEIGHT_UNIT / max(1, num_models)
    weights = cue_totals["weight"].to_numpy() * scale
    return ToxicityModel(
        cue_totals["cue"].combine_chunks(),
        weights,
        bias_sum * scale if num_models else -np.inf,
    )


def _train_shard(shard: pa.Table, prior: float) -> pa.Table:
    """Train on one shard and return each ``cue`` with a positive ``weight``, plus the bias under a null cue.

    Return an empty table if the shard has no confirmed texts or no unlabelled texts.
    """
    order = pc.sort_indices(
        shard, [("confirmed", "descending"), ("text", "ascending")]
    ).to_numpy()
    confirmed = shard["confirmed"].to_numpy()[order]
    texts = shard["text"].take(order).combine_chunks()
    if confirmed.all() or not confirmed.any():
        return pa.table(
            {"cue": pa.array([], pa.string()), "weight": pa.array([], pa.int64())}
        )

    toxic = texts[: confirmed.sum()]
    words = pa.concat_arrays(
        [
            split_words(toxic[chunk]).distinct
            for chunk in iter_chunk_slices(toxic, CHUNK_BYTES)
        ]
    )
    cues = _expand_cue_forms(words).unique()
    hits = [
        find_cues(texts[chunk], cues)
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES // 2)
    ]
    weights, bias = minimize_risk(hits, confirmed, prior, len(cues))
    quantized_weights = np.rint(
        np.append(weights[weights > 0], bias) / _WEIGHT_UNIT
    ).astype(np.int64)
    return pa.table(
        {
            "cue": pa.concat_arrays(
                [cues.filter(weights > 0), pa.nulls(1, pa.string())]
            ),
            "weight": quantized_weights,
        }
    )
