"""Packing of documents into training sequences with vector best-fit (Panigrahy et al., "Heuristics for vector bin
packing", 2011).

A sequence has three capacity dimensions: tokens, documents, and attention cost (the square of each piece's length).
Pieces are placed in descending order of length, each into the best-fitting sequence with capacity in every dimension.
They are first distributed across bounded-size shards with similar length distributions, which are packed independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    ifnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from carequeue.functions.columns import alias_columns
from carequeue.llm.rows import store
from carequeue.llm.tasks import CHUNK_BYTES, map_shards, map_texts, lengths_to_offsets
from carequeue.llm.tokenizing import SharedTokenizer, read_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

_SEQUENCES_PER_SHARD = 1 << 32


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic for choosing among the sequences that a piece fits into.

    Attributes:
        tokens: Maximum number of tokens.
        documents: Maximum number of pieces. Defaults to ``tokens``.
        attention: Maximum sum of squared piece lengths. Defaults to the cost of a single full-length piece.
        weights: Relative importance of tokens, documents and attention, each normalized by its limit.
        rule: ``residual_norm`` picks the sequence with the smallest weighted residual capacity after placement.
            ``dot_product`` picks the one whose residual capacity is best aligned with the piece's demand vector.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if (
            self.limits.min() < 1
            or min(self.weights) <= 0
            or self.rule not in ("residual_norm", "dot_product")
        ):
            raise ValueError(
                "capacities and weights must be positive, and the rule residual_norm or dot_product"
            )

    @property
    def limits(self) -> np.ndarray:
        max_documents = self.tokens if self.documents is None else self.documents
        return np.array(
            [
                self.tokens,
                max_documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )


def tokenize_into_pieces(
    documents: DataFrame,
    max_piece_tokens: int,
    end_id: int,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result only if it exceeds ``max_piece_tokens``.

    Returns the id, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than the maximum. A null or empty text yields
    just ``end_id``. Duplicate rows and null ids are kept, extra columns are ignored, and empty input gives empty output.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        SharedTokenizer(read_tokenizer(tokenizer_path))
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = tokenizer.value.encoder.encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // max_piece_tokens)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(piece_counts)[row_indices]
        )
        ends = (
            doc_lengths[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * max_piece_tokens
        )
        lengths = np.minimum(ends, max_piece_tokens)
        token_bytes = pa.array(
            [
                ids[start:end].tobytes()
                for start, end in pairwise(lengths_to_offsets(lengths))
            ],
            pa.binary(),
        )
        columns = [
            batch["id"].take(row_indices),
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            token_bytes,
        ]
        return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    schema = f"id {documents.schema[id_column].dataType.simpleString()}, piece int, start long, length long, ids binary"
    pieces = map_texts(
        documents.select(*alias_columns(id=id_column, text=text_column)),
        tokenize_batch,
        schema,
        CHUNK_BYTES // 2,
    )
    return pieces.withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), shard_pieces: int = 16384
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    All rows and columns are preserved, except that existing columns with those two names are replaced. A null length
    counts as zero, an oversized piece gets its own sequence, and ties go to the earliest opened sequence. Each shard
    holds about ``shard_pieces`` pieces. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    df = pieces.select(
        *alias_columns(
            length=greatest(col("length").cast("long"), lit(0)), piece=struct("*")
        )
    )
    # Shard round-robin in length order. Materialize the row indices, because a task retry could assign different ones.
    row_index = monotonically_increasing_id() + pmod(
        F.hash(spark_partition_id()), lit(1 << 30)
    )
    df = store(
        df.sortWithinPartitions("length").withColumn("turn", row_index), "pieces"
    )
    num_shards = max(1, math.ceil(df.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("turn", "ascending")])
        sequence_ids, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        base_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
        return pa.table(
            {
                "piece": shard["piece"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    schema = (
        StructType([df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded_df = df.withColumn("shard", (col("turn") % num_shards).cast("int"))
    return map_shards(sharded_df, "shard", num_shards, pack_shard, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its piece ``lengths``, in offset order.

    Pieces without a sequence are dropped, null ``ids`` are skipped, null offsets sort first, and empty input stays empty.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, ifnull(piece, lit(b"")))
    )
    sequences = (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id", *alias_columns(ids=ids, lengths="pieces.length")
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces best-fit in the given order, and return each one's sequence id and offset."""
    limits = capacity.limits.astype(float)
    weights = np.array(capacity.weights) / limits**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    # A sequence's id is its first piece's index. Pieces too large to share with even the smallest one skip the search.
    sequence_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    can_share = (demands + demands.min(axis=0, initial=np.inf) <= limits).all(axis=1)

    residuals = np.empty((3, len(lengths)))
    open_sequences = []
    for piece in np.flatnonzero(can_share):
        demand = demands[piece]
        candidates = np.flatnonzero(
            (residuals[:, : len(open_sequences)] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            best = candidates[
                _compute_fit_costs(
                    residuals[:, candidates], demand, weights, capacity.rule
                ).argmin()
            ]
            sequence_ids[piece], offsets[piece] = (
                open_sequences[best],
                capacity.tokens - residuals[0, best],
            )
            residuals[:, best] -= demand
        else:
            residuals[:, len(open_sequences)] = limits - demand
            open_sequences.append(piece)
    return sequence_ids, offsets


def _compute_fit_costs(
    residuals: np.ndarray, demand: np.ndarray, weights: np.ndarray, rule: str
) -> np.ndarray:
    if rule == "residual_norm":
        return weights @ (residuals - demand[:, None]) ** 2
    return -((weights * demand) @ residuals) / np.sqrt(weights @ residuals**2)
