"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of the shingles, two similar sets share at least one shingle in their *prefixes*. Only pairs
that pass this filter under every ordering are verified (Rong et al., "Efficient and scalable processing of string
similarity join", 2013). Every ordering starts with the shingles that occur in only one document. The first sorts the
rest by ascending frequency and determines which documents are compared in a task; the others sort them randomly.

Candidate pairs are never materialized as rows. Each task emits only the edges needed to connect the similar documents
it finds and skips pairs that are already connected, so the cost of a large near-duplicate cluster is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, combinations, groupby, pairwise, product
from operator import attrgetter
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carequeue.functions.columns import alias_columns
from carequeue.llm.rows import deduplicate_by_id, smallest_connected, store
from carequeue.llm.shingles import splitmix64, find_shared_shingles
from carequeue.llm.tasks import lengths_to_offsets
from carequeue.operators.graphs import with_component
from carequeue.operators.joins import join_summary
from carequeue.operators.tiles import TILE_PAIR_COLUMNS, in_tile_pairs, assign_tile
from carequeue.session import get_shuffle_partitions
from carequeue.sources.scratch import frees_scratch

# Fixed per-document weight added to the shingle count. It limits the number of short documents in a tile.
_DOCUMENT_WEIGHT = 1024
# Tile size is scaled up once a group has this many tile pairs per task, up to the maximum growth factor.
_PAIRS_PER_TASK, _MOST_GROWTH = 4, 32

_Size = TypeVar("_Size", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity and partitioning settings. ``orders`` and ``tile_shingles`` only affect performance, not results."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    orders: int = 3
    tile_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and min(self.shingle_words, self.orders, self.tile_shingles) >= 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other values at least 1"
            )

    @property
    def heaviest_document(self) -> int:
        """Maximum weight of a document in a tile, regardless of its length."""
        return (self.tile_shingles + 1) // 2

    def links(self, overlap: _Size, size_sum: _Size) -> _Size:
        """Check whether two sets with combined size ``size_sum`` and ``overlap`` common shingles meet the threshold."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )


class _GroupMember(NamedTuple):
    meeting: tuple[int, int, int]
    component: int
    size: int
    prefix: int
    shared: np.ndarray
    tile: int = 0


@frees_scratch
def jaccard_components(
    documents: DataFrame,
    rule: JaccardConfig = JaccardConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for each integer id.

    Full texts are compared, and the threshold is inclusive. A text with fewer words than the shingle length forms a
    single shingle. Null texts and texts without words match nothing. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        *alias_columns(id=col(id_column).cast("long"), text=text_column)
    )
    shingle_sets = _with_prefix_length(
        find_shared_shingles(
            deduplicate_by_id(texts, "id", "text"), rule.shingle_words
        ),
        rule,
    )
    shingle_sets = store(
        shingle_sets.withColumn("shared", when(col("prefix") > 0, col("shared"))),
        "shingle-sets",
    )
    candidates = shingle_sets.filter(col("prefix") > 0)

    equivalent_links = store(_link_equivalent_documents(candidates, rule), "twins")
    representatives = candidates.join(
        equivalent_links.select(col("b").alias("id")), "id", "left_anti"
    )
    sorted_sets = store(
        _sort_shingles_by_frequency(representatives, rule), "ordered-sets"
    )
    members = store(_build_candidate_groups(sorted_sets, rule), "neighbourhoods")

    links = equivalent_links.unionByName(
        store(
            _compare_tile_pairs(
                _pair_with_first_tile(members, rule), sorted_sets, rule
            ),
            "first-links",
        )
    )
    components = smallest_connected(links)
    pending_members = store(
        _pair_unconnected_members(members, components, rule), "unsettled"
    )
    if not pending_members.isEmpty():
        new_links = store(
            _compare_tile_pairs(pending_members, sorted_sets, rule), "further-links"
        )
        if not new_links.isEmpty():
            components = smallest_connected(
                components.toDF("a", "b").unionByName(new_links)
            )

    result = with_component(shingle_sets.select("id", "size"), components, "id")
    return result.select(
        col("id").alias(id_column),
        *alias_columns(n_shingles="size", component_id="component"),
    )


@frees_scratch
def drop_near_duplicates(
    documents: DataFrame,
    rule: JaccardConfig = JaccardConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``jaccard_components``, preserving all columns.

    If several rows share that id, keep the one with the greatest text, breaking ties by the greatest remaining columns.
    """
    documents = deduplicate_by_id(documents, id_column, text_column)
    components = jaccard_components(
        documents.select(*alias_columns(doc_id=id_column, text=text_column)), rule
    )
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        col("doc_id").alias(id_column)
    )
    return documents.join(
        store(duplicate_ids, "surplus-copies"), id_column, "left_anti"
    ).select(documents["*"])


def _with_prefix_length(shingle_sets: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Add ``prefix``, the number of shared shingles in each set's prefix. A set with none cannot match any other."""
    numerator, denominator = rule.threshold.as_integer_ratio()
    min_overlap = greatest(
        expr(f"(size * {numerator} + {denominator - 1}) div {denominator}"), lit(1)
    )
    return shingle_sets.withColumn(
        "prefix", (F.size("shared") - min_overlap + 1).cast("int")
    )


def _link_equivalent_documents(
    shingle_sets: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Link each document ``b`` to the lowest-id similar document ``a`` with the same size and shared shingles.

    Equivalent documents, including exact duplicates, have the same similarity to all others, so one can represent them.
    """
    digest = struct(*(xxhash64(lit(seed), "size", "shared") for seed in range(2)))
    candidates = shingle_sets.filter(
        rule.links(F.size("shared").cast("long"), 2 * col("size"))
    )
    candidates = candidates.select(*alias_columns(b="id", digest=digest))
    representatives = candidates.groupBy("digest").agg(F.min("b").alias("a"))
    return join_summary(
        candidates, representatives, ["digest"], where=col("a") != col("b")
    ).select("a", "b")


def _sort_shingles_by_frequency(
    shingle_sets: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Sort each set's shared shingles by their exact frequency across the input sets (the first global ordering)."""
    postings = shingle_sets.select("id", "size", explode("shared").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter(col("count") > 1)
    grouped = join_summary(postings, frequencies, ["shingle"]).groupBy("id", "size")
    sorted_sets = grouped.agg(
        sort_array(collect_list(struct("count", "shingle")))["shingle"].alias("shared")
    )
    return _with_prefix_length(sorted_sets, rule).filter(col("prefix") > 0)


def _build_candidate_groups(sorted_sets: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Build candidate groups, keyed by a ``hub`` document, such that every similar pair shares at least one group.

    Documents with a common prefix shingle are assigned to a hub: the one among them with the fewest unshared shingles.
    Most of a document's prefix shingles map to the same hub, which limits replication. A positional filter drops an
    assignment when too few shingles remain from that position to match even the smallest set in the bucket.
    """
    n_shared = F.size("shared").cast("long")
    weight = least(n_shared + _DOCUMENT_WEIGHT, lit(rule.heaviest_document))
    prefix = posexplode(F.slice("shared", 1, "prefix")).alias("place", "shingle")
    postings = sorted_sets.select(
        "id", "size", *alias_columns(n_shared=n_shared, weight=weight), prefix
    )
    hub = F.min(struct(col("size") - col("n_shared"), "id"))["id"]
    buckets = postings.groupBy("shingle").agg(
        *alias_columns(hub=hub, smallest=F.min("size"), holders=count("*"))
    )
    can_match = rule.links(
        col("n_shared") - col("place"), col("size") + col("smallest")
    )
    members = join_summary(
        postings, buckets.filter(col("holders") > 1), ["shingle"], where=can_match
    )
    return members.select("hub", "id", "weight").distinct()


def _pair_with_first_tile(members: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Pair every tile in a group with the first tile, which contains the hub. This connects most of a large group."""
    num_tiles = ceil(F.sum("weight") / rule.tile_shingles)
    group_sizes = members.groupBy("hub").agg(
        *alias_columns(tiles=num_tiles, members=count("*"))
    )
    tile = when(col("id") == col("hub"), 0).otherwise(assign_tile("id", "tiles"))
    tiled = join_summary(members, group_sizes.filter(col("members") > 1), ["hub"])
    return tiled.select(
        "hub", "id", "tiles", *alias_columns(component="id", tile=tile, leading=lit(1))
    )


def _pair_unconnected_members(
    members: DataFrame, components: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """In multi-tile groups, pair the members outside the main (highest-weight) component with all other members.

    A set is replicated once per tile it is paired with, so tile size is increased when there are many such members.
    """
    large_groups = (
        members.groupBy("hub")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > rule.tile_shingles)
    )
    members = with_component(
        join_summary(members, large_groups, ["hub"]), components, "id"
    )
    component_weights = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    main_components = component_weights.groupBy("hub").agg(
        *alias_columns(main=F.max(struct("weight", "component")), parts=count("*"))
    )
    members = join_summary(members, main_components.filter(col("parts") > 1), ["hub"])

    other_weight = greatest(col("total") - col("main.weight"), lit(1))
    target_tiles = math.sqrt(
        2 * _PAIRS_PER_TASK * get_shuffle_partitions(members.sparkSession)
    )
    growth_factor = least(
        ceil(other_weight / rule.tile_shingles / target_tiles), lit(_MOST_GROWTH)
    )
    weights = (col("total"), col("main.weight"), other_weight)
    total_tiles, main_tiles, other_tiles = (
        ceil(weight / (growth_factor * rule.tile_shingles)) for weight in weights
    )
    # Skip dedicated tiles for the main component if it fits in the other tiles, since they would only add tile pairs.
    dedicated_tiles = when(total_tiles > other_tiles, main_tiles).otherwise(0)
    in_dedicated_tile = (col("component") == col("main.component")) & (
        dedicated_tiles > 0
    )
    tile = when(
        in_dedicated_tile, other_tiles + assign_tile("id", dedicated_tiles)
    ).otherwise(assign_tile("id", other_tiles))
    return members.select(
        "hub",
        "id",
        "component",
        *alias_columns(
            tile=tile, tiles=other_tiles + dedicated_tiles, leading=other_tiles
        ),
    )


def _compare_tile_pairs(
    members: DataFrame, sorted_sets: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Compare the members of each tile pair and return edges (``a``, ``b``) between the components of similar ones."""
    pair_keys = ["hub", *TILE_PAIR_COLUMNS]
    paired = in_tile_pairs(members.join(sorted_sets, "id"), "tile", "tiles", "leading")
    # Assign a group's tile pairs to consecutive partitions; hash partitioning would put several in the same one.
    num_partitions = get_shuffle_partitions(paired.sparkSession)
    partition_id = pmod(
        F.hash("hub") + col("low_tile") * col("tiles") + col("high_tile"),
        lit(num_partitions),
    ).cast("int")
    partitioned = paired.repartitionById(num_partitions, partition_id).select(
        *pair_keys, "component", "size", "prefix", "shared", "tile"
    )
    return partitioned.sortWithinPartitions(*pair_keys, "tile").mapInArrow(
        partial(_link_batches, rule=rule), "a long, b long"
    )


def _link_batches(
    batches: Iterator[pa.RecordBatch], rule: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    tile_pairs = groupby(
        (member for batch in batches for member in _parse_members(batch)),
        attrgetter("meeting"),
    )
    block_pairs = (
        pair for _, members in tile_pairs for pair in _iter_block_pairs(members, rule)
    )
    links = np.fromiter(
        (link for pair in block_pairs for link in _find_spanning_links(pair, rule)),
        (np.int64, 2),
    )
    yield pa.record_batch({"a": links[:, 0], "b": links[:, 1]})


def _iter_block_pairs(
    members: Iterable[_GroupMember], rule: JaccardConfig
) -> Iterator[list[_GroupMember]]:
    """Split enlarged tiles into blocks of the base tile size and yield block pairs across two tiles or within one."""

    def split_into_blocks(tile: list[_GroupMember]) -> list[list[_GroupMember]]:
        weight = sum(
            min(len(member.shared) + _DOCUMENT_WEIGHT, rule.heaviest_document)
            for member in tile
        )
        num_blocks = max(1, round(weight / rule.tile_shingles))
        return [tile[start::num_blocks] for start in range(num_blocks)]

    first_blocks, *other_blocks = (
        split_into_blocks(list(tile))
        for _, tile in groupby(members, attrgetter("tile"))
    )
    pairs = (
        product(first_blocks, *other_blocks)
        if other_blocks
        else combinations(first_blocks, min(2, len(first_blocks)))
    )
    return (list(chain(*pair)) for pair in pairs)


def _parse_members(batch: pa.RecordBatch) -> Iterator[_GroupMember]:
    shingles = batch["shared"].values.to_numpy().view(np.uint64)
    shingle_sets = (
        shingles[start:end]
        for start, end in pairwise(batch["shared"].offsets.to_numpy())
    )
    scalar_columns = batch.drop_columns(["shared"]).columns
    hubs, low_tiles, high_tiles, *values, tiles = (
        column.to_numpy().tolist() for column in scalar_columns
    )
    return map(
        _GroupMember, zip(hubs, low_tiles, high_tiles), *values, shingle_sets, tiles
    )


def _find_spanning_links(
    members: list[_GroupMember], rule: JaccardConfig
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest of the members' similarity graph."""
    labels, sizes = np.array([(member.component, member.size) for member in members]).T
    bitsets, *prefixes = _build_bitsets(members, rule.orders)
    for i in range(1, len(members)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        for prefix in prefixes:
            candidates = candidates[(prefix[candidates] & prefix[i]).any(axis=1)]
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        for label in set(
            labels[
                candidates[rule.links(overlaps, sizes[candidates] + sizes[i])]
            ].tolist()
        ):
            yield label, labels[i]
            labels[labels == labels[i]] = label


def _build_bitsets(members: list[_GroupMember], orders: int) -> np.ndarray:
    """Build bitsets of the members' full sets, then their prefixes per ordering, with one bit per distinct shingle."""
    shingles, bit_indices = np.unique(
        np.concatenate([member.shared for member in members]), return_inverse=True
    )
    random_orderings = splitmix64(
        shingles + np.arange(1, orders, dtype=np.uint64)[:, None]
    )
    bits = np.zeros((1 + orders, len(members), -(-len(shingles) // 64) * 64), bool)
    for i, (start, end) in enumerate(
        pairwise(lengths_to_offsets([len(member.shared) for member in members]))
    ):
        indices = bit_indices[start:end]
        prefix_length = members[i].prefix
        bits[0, i, indices] = bits[1, i, indices[:prefix_length]] = True
        for order, ranks in enumerate(random_orderings, 2):
            bits[
                order,
                i,
                indices[ranks[indices].argpartition(prefix_length - 1)[:prefix_length]],
            ] = True
    return np.packbits(bits, axis=2).view(np.uint64)
