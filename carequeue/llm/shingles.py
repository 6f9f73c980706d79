"""Per-document word shingle sets, filtered to the shingles that occur in more than one document.

Nearly all shingles in a corpus occur in only one document. They count towards its set size but never towards an
intersection, so a similarity join needs only their count. Finding them takes one shuffle of all shingles and one of
the shared shingles, both as compressed blocks rather than rows. Shingles are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from carequeue.functions.columns import null_as_zero
from carequeue.llm.tasks import (
    map_shards,
    map_texts,
    lengths_to_offsets,
    iter_runs,
    sorted_distinct,
    is_run_start,
)
from carequeue.llm.words import hash_strings, split_words

# Approximate amount of text whose shingles are sorted in a single task.
_RANGE_BYTES = 8 << 20
# Maximum number of blocks a task splits its output into. With more hash ranges than this, the shuffle takes multiple
# hops so that blocks stay large regardless of corpus size.
_FAN_OUT = 512
_DOCUMENT_COLUMNS = ["range", "id", "size", "known"]
_SHUFFLE_SCHEMA = "range int, id long, size long, known array<long>, singles binary, owners binary, repeated binary"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class _ShingleBatch(NamedTuple):
    """Rows of ``documents``, ``singles`` with their document ids (``owners``), and ``repeated`` shingles without ids."""

    documents: pa.Table
    singles: np.ndarray
    owners: np.ndarray
    repeated: np.ndarray

    @classmethod
    def opened(cls, messages: pa.Table) -> _ShingleBatch:
        singles, owners, repeated = (
            _unpack_int64(messages[name]) for name in cls._fields[1:]
        )
        return cls(
            messages.select(_DOCUMENT_COLUMNS).drop_null(),
            singles,
            owners,
            sorted_distinct(repeated),
        )


@dataclass(frozen=True)
class _ShuffleRoute:
    """Multi-hop shuffle that range-partitions singles by shingle hash or, with ``by_owner``, by document id hash.

    Each hop groups the ranges by the corresponding entry of ``spans``, the last of which is 1, and sends each block to
    an arbitrary range in the group that contains its destination.
    """

    ranges: int
    spans: tuple[int, ...]
    by_owner: bool = False

    def range_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes.view(np.uint64) >> 32) * self.ranges >> 32).astype(np.int32)

    def send(self, parcel: _ShingleBatch, hop: int = 0) -> pa.Table:
        hashes = (
            splitmix64(parcel.owners.view(np.uint64))
            if self.by_owner
            else parcel.singles
        )
        singles = self._blocks(
            hashes, self.spans[hop], singles=parcel.singles, owners=parcel.owners
        )
        repeated = self._blocks(
            parcel.repeated, self.spans[hop], repeated=parcel.repeated
        )
        return pa.concat_tables(
            [parcel.documents, singles, repeated], promote_options="default"
        )

    def receive(
        self, sent: DataFrame, func: Callable[[_ShingleBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Forward the first hop's output through the remaining hops, then apply ``func`` to each range's data."""

        def map_ranges(
            messages: DataFrame,
            handler: Callable[[_ShingleBatch], pa.Table],
            out_schema: str,
        ) -> DataFrame:
            return map_shards(
                messages,
                "range",
                self.ranges,
                lambda table: handler(_ShingleBatch.opened(table)),
                out_schema,
            )

        for hop in range(1, len(self.spans)):
            sent = map_ranges(sent, partial(self.send, hop=hop), _SHUFFLE_SCHEMA)
        return map_ranges(sent, func, schema)

    def _blocks(self, hashes: np.ndarray, span: int, **columns: np.ndarray) -> pa.Table:
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        base_ranges = self.range_of(hashes[order]) // span * span
        groups = [order[start:end] for start, end in iter_runs(base_ranges)]
        packed = {
            name: [_pack(values[group]) for group in groups]
            for name, values in columns.items()
        }
        # Salt with a sum, which is independent of block arrival order, so that a retried task picks the same ranges.
        base_ranges, salts = base_ranges[is_run_start(base_ranges)], np.array(
            [int(hashes[g].sum()) >> 8 for g in groups], np.int64
        )
        ranges = (
            base_ranges + salts % np.minimum(span, self.ranges - base_ranges)
        ).astype(np.int32)
        return pa.table(
            {
                "range": ranges,
                **{
                    name: pa.array(blocks, pa.binary())
                    for name, blocks in packed.items()
                },
            }
        )


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set ``size`` and sorted ``shared`` shingles of each document (a unique ``id`` and a ``text``).

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    num_ranges = (
        texts.agg(null_as_zero(F.sum(octet_length("text")))).first()[0] // _RANGE_BYTES
        + 1
    )
    spans = (1,)
    while spans[0] * _FAN_OUT < num_ranges:
        spans = (spans[0] * _FAN_OUT, *spans)
    shingle_route = _ShuffleRoute(num_ranges, spans)
    document_route = _ShuffleRoute(num_ranges, spans, by_owner=True)

    def emit_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            shingle_route.send(
                _extract_shingles(batch, width, shingle_route)
            ).to_batches()
        )

    # Sort the rows so that a retried task forms the same batches and therefore emits the same messages.
    messages = map_texts(
        texts.sortWithinPartitions("id"), emit_shingles, _SHUFFLE_SCHEMA
    )
    shared = shingle_route.receive(
        messages,
        lambda parcel: document_route.send(_filter_shared_shingles(parcel)),
        _SHUFFLE_SCHEMA,
    )
    return document_route.receive(
        shared, _collect_shingle_sets, "id long, size long, shared array<long>"
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, row index) pairs as two arrays, sorted by shingle."""
    words = split_words(texts)
    # Zero padding after each text stops shingles from spanning two texts and completes the shingles of short texts.
    positions = np.arange(len(words.codes)) + words.rows * (width - 1)
    padded = np.zeros(len(words.codes) + len(texts) * (width - 1), np.uint64)
    padded[positions] = hash_strings(words.distinct)[words.codes]
    words_remaining = np.cumsum(words.counts)[words.rows] - np.arange(len(words.codes))
    is_shingle_start = (words_remaining >= width) | is_run_start(words.rows)
    positions = positions[is_shingle_start]
    rows = words.rows[is_shingle_start].astype(np.min_scalar_type(len(texts)))

    shingles = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles + padded[offset:][positions])
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    is_distinct = is_run_start(shingles) | is_run_start(rows)
    return shingles[is_distinct], rows[is_distinct]


def _extract_shingles(
    batch: pa.RecordBatch, width: int, route: _ShuffleRoute
) -> _ShingleBatch:
    """Extract a batch's documents and shingles. ``singles`` are the shingles found in only one of its documents.

    A shingle found in several is already ``known`` to be shared. It stays on the document rows and is sent to its hash
    range only once, as ``repeated``, so frequent shingles cannot skew a range.
    """
    shingles, rows = _distinct_shingles(batch["text"], width)
    ids = batch["id"].to_numpy()
    is_first = is_run_start(shingles)
    shingles = shingles.view(np.int64)
    is_single = is_first & np.roll(is_first, -1)
    known = shingles[~is_single][np.argsort(rows[~is_single], kind="stable")]
    documents = {
        "range": route.range_of(splitmix64(ids.view(np.uint64))),
        "id": ids,
        "size": np.bincount(rows, minlength=len(ids)),
        "known": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows[~is_single], minlength=len(ids))), known
        ),
    }
    return _ShingleBatch(
        pa.table(documents),
        shingles[is_single],
        ids[rows[is_single]],
        shingles[is_first & ~is_single],
    )


def _filter_shared_shingles(parcel: _ShingleBatch) -> _ShingleBatch:
    """Keep only the singles that also occur in another input batch."""
    shingles = np.append(parcel.singles, parcel.repeated)
    order = np.argsort(shingles, kind="stable")
    is_first = is_run_start(shingles[order])
    shared_indices = order[
        ~(is_first & np.roll(is_first, -1)) & (order < len(parcel.singles))
    ]
    return _ShingleBatch(
        parcel.documents,
        shingles[shared_indices],
        parcel.owners[shared_indices],
        parcel.repeated[:0],
    )


def _collect_shingle_sets(parcel: _ShingleBatch) -> pa.Table:
    """Merge the ``known`` shingles of each document in a range with those found to be shared across batches."""
    documents = parcel.documents.sort_by("id")
    ids = documents["id"].to_numpy()
    known = documents["known"]
    shingles = np.append(pc.list_flatten(known).to_numpy(), parcel.singles)
    owners = np.append(
        np.repeat(ids, pc.list_value_length(known).to_numpy()), parcel.owners
    )
    order = np.lexsort((shingles, owners))
    shared = pa.ListArray.from_arrays(
        np.append(np.searchsorted(owners[order], ids), len(order)), shingles[order]
    )
    return pa.table({"id": ids, "size": documents["size"], "shared": shared})


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers. Their high bytes are similar, so grouping them compresses better."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_int64(column: pa.ChunkedArray) -> np.ndarray:
    blocks = map(zstandard.decompress, column.drop_null().to_pylist())
    arrays = (
        np.frombuffer(block, np.uint8).reshape(8, -1).T.ravel().view(np.int64)
        for block in blocks
    )
    return np.concatenate([np.empty(0, np.int64), *arrays])
