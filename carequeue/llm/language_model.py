"""Document scoring with a gated recurrent language model trained on the full corpus.

Each text is tokenized into its words followed by an end-of-text token. The network predicts *symbols*: the end token
and the most frequent words each have a dedicated symbol, and all other words are bucketed into the remaining symbols
by prefix. A token's probability is

    P(class | history) * P(symbol | class, history) * P(word | symbol),

where the last factor is the word's add-one smoothed relative frequency within its symbol. The word count table grows
with the corpus, so only a bounded head of frequent words is broadcast, and counts for tail words are looked up with a
join. Words are keyed by a 64-bit hash.

Texts are encoded once and reused for both training and scoring::

    vocabulary = count_vocabulary(documents)
    encoded = vocabulary.encode(documents)
    scores = train_language_model(vocabulary, encoded).score(encoded)
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.llm.recurrent import END_SYMBOL, Architecture, Network
from carequeue.llm.rows import store
from carequeue.llm.tasks import (
    map_shards,
    map_texts,
    lengths_to_offsets,
    with_text_metric,
)
from carequeue.llm.words import TokenizedTexts, hash_strings, split_words

_SYMBOL_DTYPE = np.dtype("<u2")
_ENCODED_SCHEMA = "symbols binary, n_tokens long, n_known long, log_counts double, log_shares double, tail array<long>"
# Large chunks have fewer distinct words per token and keep more batch lanes busy while the longest text is processed.
_CHUNK_BYTES = 16 << 20
# Training phase boundaries, as fractions of the documents. Weights are averaged after each phase. Early phases are
# short because averaging only helps once the model replicas have converged on the same hidden representations.
_PHASE_BOUNDARIES = (0, 1 / 64, 1 / 8, 1 / 2, 1)
_HASH_BUCKETS = 1 << 40
# Weights are summed as fixed-point multiples of this unit, so the result is independent of summation order.
_WEIGHT_UNIT = 2.0**-48


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary data that is broadcast to every task. Its size is independent of the corpus size.

    Attributes:
        head: Hashes of the most frequent words, in descending order of frequency.
        head_counts: Counts of the head words, followed by a 0 for all other words.
        word_symbols: Dedicated symbols of the top head words.
        group_symbols: Symbols shared by the remaining words.
        frequencies: Number of training tokens per symbol.
        shared_totals: Add-one smoothing denominator for each shared symbol; 0 for the other symbols.
        distinct_tokens: Number of distinct training tokens.
        group_letters: Length of the word prefix that determines a word's shared symbol.
    """

    head: np.ndarray
    head_counts: np.ndarray
    word_symbols: np.ndarray
    group_symbols: np.ndarray
    frequencies: np.ndarray
    shared_totals: np.ndarray
    distinct_tokens: int
    group_letters: int

    @property
    def tokens(self) -> int:
        return int(self.frequencies.sum())

    @property
    def smoothed_frequencies(self) -> np.ndarray:
        return np.maximum(self.frequencies + 1, self.shared_totals)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.head)

    def look_up(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words outside the head."""
        ranks = self._ranks.get_indexer(hashes) % (len(self.head) + 1)
        symbols = self.group_symbols[
            _assign_word_groups(words, len(self.group_symbols), self.group_letters)
        ]
        has_dedicated_symbol = ranks < len(self.word_symbols)
        symbols[has_dedicated_symbol] = self.word_symbols[ranks[has_dedicated_symbol]]
        return symbols, self.head_counts[ranks]


@dataclass(frozen=True)
class Vocabulary:
    """The ``word`` and ``count`` table of all training words, along with the broadcast lexicon."""

    counts: DataFrame
    lexicon: Broadcast[Lexicon]
    architecture: Architecture

    def encode(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Encode each row's full text for training and scoring, and materialize the result with its ``doc_id``.

        A null or empty text is encoded as just the end token. Duplicate rows and rows with a null id are encoded like
        any other. Other columns are ignored.
        """
        lexicon = self.lexicon
        hash_bucket = pmod(xxhash64(id_column, text_column), lit(_HASH_BUCKETS))
        texts = documents.select(
            *alias_columns(doc_id=id_column, lot=hash_bucket, text=text_column)
        )
        schema = f"doc_id {texts.dtypes[0][1]}, lot long, {_ENCODED_SCHEMA}"
        encoded = map_texts(
            texts,
            lambda batch: _encode_batch(batch, lexicon.value),
            schema,
            _CHUNK_BYTES,
        )
        return store(
            encoded.withColumn("row", monotonically_increasing_id()), "encoded-texts"
        )


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: Network

    def score(self, encoded: DataFrame) -> DataFrame:
        """Score every encoded text without truncation.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
        probability under an add-one smoothed unigram model) and ``score`` (log10 probability under this model).
        """
        lexicon = self.vocabulary.lexicon.value
        tail_stats = (
            encoded.select("row", explode("tail").alias("word"))
            .join(self.vocabulary.counts, "word")
            .groupBy("row")
            .agg(
                *alias_columns(
                    tail_known=F.count("*"), tail_logs=F.sum(log10(col("count") + 1))
                )
            )
        )
        score_fn = partial(_score_symbols, network=self.network)
        scored = with_text_metric(
            encoded, "of_symbols", "symbols", score_fn, _CHUNK_BYTES
        )
        log_total = math.log10(lexicon.tokens + lexicon.distinct_tokens + 1)
        return scored.join(tail_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + null_as_zero("tail_known")).alias("n_known"),
            lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (
                col("log_counts")
                + null_as_zero("tail_logs")
                - col("n_tokens") * log_total
            ).alias("base_score"),
            (col("of_symbols") + col("log_shares") + null_as_zero("tail_logs")).alias(
                "score"
            ),
        )


def count_vocabulary(
    documents: DataFrame,
    architecture: Architecture = Architecture(),
    head_words: int = 1 << 18,
    text_column: str = "text",
    group_letters: int = 3,
) -> Vocabulary:
    """Count the tokens in all rows, treating null text as empty. At most ``head_words`` counts are broadcast.

    Words without a dedicated symbol are bucketed into shared symbols by the hash of their first ``group_letters``
    letters. The network only sees the shared symbol; full-word counts distinguish the words within it.
    """
    if not 2 <= architecture.symbols <= 1 << 16:
        raise ValueError("a network has from 2 to 65,536 symbols")
    texts = documents.select(*alias_columns(text=text_column))
    groups = architecture.symbols // 2
    count_words = partial(_count_words, groups=groups, letters=group_letters)
    counts = map_texts(
        texts, count_words, "word long, group int, count long", _CHUNK_BYTES
    )
    counts = store(
        counts.groupBy("word", "group").agg(F.sum("count").alias("count")), "vocabulary"
    )
    lexicon = _build_lexicon(
        counts, texts.count(), architecture.symbols, groups, head_words, group_letters
    )
    return Vocabulary(
        counts.drop("group"),
        documents.sparkSession.sparkContext.broadcast(lexicon),
        architecture,
    )


def train_language_model(
    vocabulary: Vocabulary,
    encoded: DataFrame,
    learning_rate: float = 0.02,
    shard_tokens: int = 1 << 21,
) -> LanguageModel:
    """Train the network for one epoch over the encoded texts.

    Texts are hash-partitioned into shards of about ``shard_tokens`` tokens. Each shard trains a replica of the network
    and the replicas are averaged, so the model is independent of input partitioning and task retries. Duplicate rows
    are not removed. With empty input, the model assigns equal probability to all symbols.
    """
    network = Network.untrained(
        vocabulary.architecture, vocabulary.lexicon.value.smoothed_frequencies
    )
    phase_filters = [
        col("lot").between(int(start * _HASH_BUCKETS), int(end * _HASH_BUCKETS) - 1)
        for start, end in pairwise(_PHASE_BOUNDARIES)
    ]
    token_counts = encoded.agg(
        *(F.sum(when(in_phase, col("n_tokens"))) for in_phase in phase_filters)
    ).first()
    for phase_index, (in_phase, num_tokens) in enumerate(
        zip(phase_filters, token_counts)
    ):
        if num_tokens:
            phase_lr = learning_rate * (1 - phase_index / len(phase_filters))
            num_shards = math.ceil(num_tokens / shard_tokens)
            network = _train_and_average(
                network,
                encoded.filter(in_phase).select("lot", "symbols"),
                num_tokens,
                num_shards,
                phase_lr,
            )
    return LanguageModel(vocabulary, network)


def _assign_word_groups(words: pa.Array, groups: int, letters: int) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(words, 0, letters).dictionary_encode()
    return (hash_strings(prefixes.dictionary) % groups).astype(np.int32)[
        prefixes.indices.to_numpy()
    ]


def _hashes(words: TokenizedTexts) -> np.ndarray:
    return hash_strings(words.distinct).view(np.int64)


def _count_words(batch: pa.RecordBatch, groups: int, letters: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    return pa.record_batch(
        {
            "word": _hashes(words),
            "group": _assign_word_groups(words.distinct, groups, letters),
            "count": counts,
        }
    )


def _select_head_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return the top words by descending count, using the lowest count cutoff that selects at most ``max_words``.

    The cutoff comes from a histogram, so no single task has to merge the top words of every partition. The histogram
    is small: counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(desc("count"))
        .take(max_words)
    )
    cumulative_words = accumulate(row.words for row in histogram)
    cutoffs = [
        count
        for (count, _), num_words in zip(histogram, cumulative_words)
        if num_words <= max_words
    ]
    head = counts.filter(col("count") >= lit(min(cutoffs, default=None)))
    return head.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _build_lexicon(
    word_counts: DataFrame,
    num_documents: int,
    num_symbols: int,
    groups: int,
    head_words: int,
    letters: int,
) -> Lexicon:
    head = _select_head_words(word_counts, head_words)
    dedicated = head.slice(0, num_symbols - groups - 1)
    dedicated_counts = dedicated["count"].to_numpy()
    dedicated_groups = dedicated["group"].to_numpy()

    token_counts, type_counts = np.zeros((2, groups), np.int64)
    for group, group_tokens, group_types in (
        word_counts.groupBy("group").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[group], type_counts[group] = group_tokens, group_types
    distinct_tokens = int(type_counts.sum()) + (num_documents > 0)
    np.subtract.at(token_counts, dedicated_groups, dedicated_counts)
    np.subtract.at(type_counts, dedicated_groups, 1)

    # Assign symbol ids by frequency rank so that each class contains symbols of similar frequency.
    counts = np.concatenate([dedicated_counts, token_counts])
    symbol_ids = (np.argsort(np.argsort(-counts, kind="stable")) + 1).astype(
        _SYMBOL_DTYPE
    )
    word_symbols, group_symbols = np.split(symbol_ids, [len(dedicated)])
    frequencies, shared_totals = np.zeros((2, num_symbols), np.int64)
    frequencies[END_SYMBOL], frequencies[symbol_ids] = num_documents, counts
    shared_totals[group_symbols] = token_counts + type_counts + 1
    head_hashes = head["word"].to_numpy()
    head_counts = np.append(head["count"].to_numpy(), 0)
    return Lexicon(
        head_hashes,
        head_counts,
        word_symbols,
        group_symbols,
        frequencies,
        shared_totals,
        distinct_tokens,
        letters,
    )


def _build_symbol_sequence(words: TokenizedTexts, symbols: np.ndarray) -> np.ndarray:
    """Concatenate the symbols of all texts, terminating each text with ``END_SYMBOL``."""
    sequence = np.full(len(words.codes) + len(words.counts), END_SYMBOL, _SYMBOL_DTYPE)
    sequence[np.arange(len(words.codes)) + words.rows] = symbols[words.codes]
    return sequence


def _train_and_average(
    network: Network,
    encoded: DataFrame,
    total_tokens: float,
    num_shards: int,
    learning_rate: float,
) -> Network:
    """Train one replica per shard and average the replicas, weighted by each shard's fraction of ``total_tokens``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols = _concat_symbols(
            shard.sort_by([("lot", "ascending"), ("symbols", "ascending")])["symbols"]
        )
        weights = network.trained(symbols, learning_rate).weights.astype(np.float64)
        quantized = np.rint(
            weights * (len(symbols) / total_tokens / _WEIGHT_UNIT)
        ).astype(np.int64)
        return pa.table({"place": np.arange(len(quantized)), "units": quantized})

    sharded = encoded.withColumn("shard", (col("lot") % num_shards).cast("int"))
    replica_weights = map_shards(
        sharded, "shard", num_shards, train_shard, "place long, units long"
    )
    weight_sums = (
        replica_weights.groupBy("place")
        .agg(F.sum("units").alias("units"))
        .toArrow()
        .sort_by("place")["units"]
        .to_numpy()
    )
    return Network(
        network.architecture, (weight_sums * _WEIGHT_UNIT).astype(np.float32)
    )


def _concat_symbols(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist()), _SYMBOL_DTYPE)


def _score_symbols(encoded: pa.Array, network: Network) -> np.ndarray:
    return network.log_likelihoods(_concat_symbols(encoded))


def _encode_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> pa.RecordBatch:
    """Encode each text as symbols and compute per-text sums, treating ``tail`` words (outside the head) as unseen."""
    words = split_words(batch["text"])
    hashes = _hashes(words)
    symbols, counts = lexicon.look_up(words.distinct, hashes)
    log_counts = np.log10(counts + 1)
    totals = lexicon.shared_totals[symbols]
    end_count = lexicon.frequencies[END_SYMBOL]
    log_shares = np.where(totals > 0, log_counts - np.log10(np.maximum(totals, 1)), 0)
    in_tail = (counts == 0)[words.codes]
    tail_sizes = np.bincount(words.rows[in_tail], minlength=len(batch))
    sequence = _build_symbol_sequence(words, symbols)
    bounds = pairwise(lengths_to_offsets(words.counts + 1))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, word_values[words.codes], len(batch)).astype(
            float
        )

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lot": batch["lot"],
            "symbols": pa.array(
                [sequence[start:end].tobytes() for start, end in bounds], pa.binary()
            ),
            "n_tokens": words.counts + 1,
            "n_known": words.counts - tail_sizes + (end_count > 0),
            "log_counts": sum_per_text(log_counts) + np.log10(end_count + 1),
            "log_shares": sum_per_text(log_shares),
            "tail": pa.ListArray.from_arrays(
                lengths_to_offsets(tail_sizes), hashes[words.codes[in_tail]]
            ),
        }
    )
