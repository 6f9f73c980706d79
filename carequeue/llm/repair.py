"""Minimum-cost conversation repair, so that user and assistant turns alternate after an optional system row.

Spark sorts the rows and detects their faults. Each row is then encoded as a small integer, its symbol, and only the
symbols go through the block lookup tables, in segments of bounded length. A multi-segment conversation is never traced
in a single task: each segment computes a small transition table over all cost vectors, those tables are composed to
find the segment boundary conditions, and each segment is then traced independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    left,
    lit,
    nullif,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from carequeue.functions.columns import null_as_false, alias_columns, null_as_zero
from carequeue.llm.repair_tables import (
    DELETE,
    FINAL_VECTOR,
    ROLE_INITIALS,
    INSERT,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    block_tables,
)
from carequeue.llm.rows import store
from carequeue.llm.tasks import configure_workers
from carequeue.operators.joins import join_summary
from carequeue.operators.ranking import with_row_number

FAULTS = ("blank", "duplicate", "truncated")

_ROW = ["conv_id", "position"]
_SEGMENT = ["conv_id", "segment"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class RepairResult:
    """The faults detected in each conversation and the edits that repair it.

    Attributes:
        report: One row per ``conv_id``, with the number of ``gaps`` in its turn numbers, a row count for each of the
            ``FAULTS``, the number of ``illegal`` transitions between adjacent roles and the repair ``cost``.
        edits: One row per ``edit``, sequenced by ``step`` within a ``conv_id``: K keeps a row, R changes its role,
            D deletes it and I inserts one. ``role`` and ``text`` hold the values after the edit. Inserted rows have
            empty text and a null ``source_turn``, ``source_role`` and ``fault``.
    """

    report: DataFrame
    edits: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired conversations: ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``."""
        numbered_df = with_row_number(
            self.edits.filter(col("edit") != DELETE), ["conv_id"], ["step"], "turn"
        )
        return numbered_df.select(
            "conv_id", (col("turn") - 1).alias("turn"), "role", "text"
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    block_rows: int = 4,
    segment_rows: int = 16384,
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Rows are sorted by ``conv_id``, ``turn``, ``role`` and ``text``, nulls first. Each row gets the first fault that
    applies: *blank* if its text is null, empty or whitespace, *duplicate* if an earlier row has the same role and text
    (including exact duplicate rows), and *truncated* if its text lacks sentence-ending punctuation. Blank and duplicate
    rows are always deleted. A null or empty role is invalid. Ties between equal-cost repairs go to the
    lexicographically smallest sequence of edit codes.

    Texts and conversations may have any length. Rows with a null ``conv_id`` are dropped, extra columns are ignored,
    and empty input produces empty results. ``block_rows`` and ``segment_rows`` never affect the result.
    """
    rows_df = turns.select("conv_id", "turn", "role", "text").dropna(subset="conv_id")
    rows_df = store(
        _with_fault_features(
            with_row_number(rows_df, ["conv_id"], ["turn", "role", "text"], "position")
        ),
        "ordered-turns",
    )
    flagged_df = store(_with_faults(rows_df), "marked-turns")

    segment = expr(f"(position - 1) div {int(segment_rows)}").alias("segment")
    symbols = sort_array(collect_list(struct("position", "symbol")))["symbol"].alias(
        "symbols"
    )
    segments_df = store(
        flagged_df.groupBy("conv_id", segment).agg(symbols), "turn-segments"
    )
    configure_workers(turns.sparkSession)
    segments_df = segments_df.join(
        _compute_segment_boundaries(segments_df, costs, block_rows), _SEGMENT, "left"
    )
    traced_df = store(
        _trace_segment_edits(segments_df, costs, block_rows), "traced-segments"
    )
    return RepairResult(
        _report(flagged_df, traced_df),
        store(
            _build_edit_rows(traced_df, rows_df, flagged_df, segment_rows), "turn-edits"
        ),
    )


def compute_repair_digests(edits: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with its edit codes (``audit``) and a hash of its repaired lines (``repaired_sha256``).

    The ``role:text`` lines must be hashed in order, so each conversation streams through one task, a batch at a time.
    """
    schema = (
        StructType([edits.schema["conv_id"]])
        .add("audit", "string")
        .add("repaired_sha256", "string")
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            audit = bytearray()
            digest = hashlib.sha256()
            separator = ""
            for _, edit, role, text in conv_rows:
                audit += edit.encode()
                if edit != DELETE:
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            yield {
                "conv_id": conv_id,
                "audit": audit.decode(),
                "repaired_sha256": digest.hexdigest(),
            }

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return sorted_df.select("conv_id", "edit", "role", "text").mapInArrow(
        iter_digest_batches, schema
    )


def _with_fault_features(df: DataFrame) -> DataFrame:
    """Add each text's last non-whitespace character and hash, so fault detection need not shuffle the text."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    return df.withColumns(
        {"ending": nullif(last_char, lit("")), "content": unhex(sha2("text", 256))}
    )


def _with_faults(df: DataFrame) -> DataFrame:
    """Return each row's ``turn``, ``fault`` and ``symbol``, and an ``illegal`` flag for invalid role transitions."""
    role_initial = coalesce(left("role", lit(1)), lit(""))
    first_seen_df = df.groupBy("conv_id", "role", "content").agg(
        F.min("position").alias("position")
    )
    prev_role_df = df.select(
        "conv_id", *alias_columns(position=col("position") + 1, previous=role_initial)
    )
    df = df.join(
        first_seen_df.select(*_ROW, lit(True).alias("is_first")), _ROW, "left"
    ).join(prev_role_df, _ROW, "left")

    conditions = (
        col("ending").isNull(),
        col("is_first").isNull(),
        ~col("ending").isin(*_SENTENCE_ENDS),
    )
    fault = coalesce(
        *(when(condition, name) for name, condition in zip(FAULTS, conditions))
    )
    role_index = coalesce(
        *(when(role_initial == initial, i) for i, initial in enumerate(ROLE_INITIALS)),
        lit(len(ROLE_INITIALS)),
    )
    symbol = (
        when(fault.isNull(), role_index)
        .when(fault == "truncated", role_index + TRUNCATED)
        .otherwise(UNUSABLE)
    )
    is_illegal = null_as_false(
        ~concat("previous", role_initial).isin(*_VALID_ROLE_TRANSITIONS)
    )
    return df.select(
        *_ROW,
        "turn",
        *alias_columns(fault=fault, symbol=symbol.cast("byte"), illegal=is_illegal),
    )


def _compute_segment_boundaries(
    segments_df: DataFrame, costs: EditCosts, block_rows: int
) -> DataFrame:
    """Return the entry ``state``, exit cost ``vector`` and ``is_last`` per segment of multi-segment conversations."""

    def compute_transitions(segments: pa.Array) -> pa.Array:
        transition_fn = block_tables(costs, block_rows).effect
        return pa.array(
            [transition_fn(symbols.values.to_numpy()).ravel() for symbols in segments],
            pa.list_(pa.int16()),
        )

    def compose_transitions(group: pa.Table) -> pa.Table:
        group = group.sort_by("segment")
        num_vectors = len(block_tables(costs, block_rows).vectors)
        transitions = (
            group["effect"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), num_vectors, -1)
        )
        vectors = np.full(len(group), FINAL_VECTOR, np.int32)
        states = np.full(len(group), START, np.int32)
        for i in reversed(range(1, len(group))):
            vectors[i - 1] = transitions[i, vectors[i], -1]
        for i in range(len(group) - 1):
            states[i + 1] = transitions[i, vectors[i], states[i]]
        is_last = np.arange(len(group)) == len(group) - 1
        return pa.table(
            [*group.select(_SEGMENT), states, vectors, is_last],
            [*_SEGMENT, "state", "vector", "is_last"],
        )

    multi_segment_df = segments_df.join(
        segments_df.filter(col("segment") == 1).select("conv_id"),
        "conv_id",
        "left_semi",
    )
    transitions_df = multi_segment_df.repartition(*_SEGMENT).select(
        *_SEGMENT, arrow_udf(compute_transitions, "array<short>")("symbols")
    )
    boundary_fields = StructType.fromDDL("state int, vector int, is_last boolean")
    schema = StructType([*segments_df.select(*_SEGMENT).schema, *boundary_fields])
    return (
        transitions_df.toDF(*_SEGMENT, "effect")
        .groupBy("conv_id")
        .applyInArrow(compose_transitions, schema)
    )


def _trace_segment_edits(
    segments_df: DataFrame, costs: EditCosts, block_rows: int
) -> DataFrame:
    """Return each segment's ``cost`` and ``edits``. An edit's ``before`` field is its row offset in the segment."""
    result_type = StructType.fromDDL(
        "cost long, edits array<struct<edit string, new_role string, before int>>"
    )
    arrow_result_type = to_arrow_type(result_type)

    def trace_segment(symbols: pa.ListScalar, *boundary: int) -> dict:
        cost, edits = block_tables(costs, block_rows).trace(
            symbols.values.to_numpy(), *boundary
        )
        row_offsets = np.cumsum(
            [0, *(edit.initial != INSERT for edit in edits)]
        ).tolist()
        return {
            "cost": cost,
            "edits": [(*edit, offset) for edit, offset in zip(edits, row_offsets)],
        }

    def trace_batch(
        symbols: pa.Array, states: pa.Array, vectors: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        boundaries = (values.to_pylist() for values in (states, vectors, is_last))
        return pa.array(map(trace_segment, symbols, *boundaries), arrow_result_type)

    boundary_defaults = {"state": START, "vector": FINAL_VECTOR, "is_last": True}
    traced_df = segments_df.fillna(boundary_defaults).withColumn(
        "traced", arrow_udf(trace_batch, result_type)("symbols", *boundary_defaults)
    )
    return traced_df.select(*_SEGMENT, "traced.*")


def _build_edit_rows(
    traced_df: DataFrame, rows_df: DataFrame, flagged_df: DataFrame, segment_rows: int
) -> DataFrame:
    edits_df = traced_df.select(*_SEGMENT, posexplode("edits")).select(
        *_SEGMENT, "pos", "col.*"
    )
    # A segment has at most two insertions before each row and two at its end.
    step = col("segment") * (3 * segment_rows + 2) + col("pos")
    edits_df = edits_df.withColumns(
        {"step": step, "position": col("segment") * segment_rows + col("before") + 1}
    )
    edits_df = edits_df.join(rows_df, _ROW, "left").join(
        flagged_df.select(*_ROW, "fault"), _ROW, "left"
    )

    def null_if_inserted(name: str) -> Column:
        return when(col("edit") != INSERT, col(name))

    repaired_cols = alias_columns(
        role=coalesce("new_role", "role"), text=null_if_inserted("text").otherwise("")
    )
    source_cols = alias_columns(
        source_turn=null_if_inserted("turn"),
        source_role=null_if_inserted("role"),
        fault=null_if_inserted("fault"),
    )
    return edits_df.select("conv_id", "step", "edit", *repaired_cols, *source_cols)


def _report(flagged_df: DataFrame, traced_df: DataFrame) -> DataFrame:
    counts = {name: count_if(col("fault") == name) for name in FAULTS} | {
        "illegal": count_if("illegal")
    }
    turn_counts_df = flagged_df.groupBy(
        "conv_id", col("turn").cast("decimal(20)").alias("turn")
    ).agg(*alias_columns(**counts))
    gaps = null_as_zero(F.max("turn") - F.min("turn") + 1 - count("turn")).try_cast(
        "long"
    )
    conv_counts_df = turn_counts_df.groupBy("conv_id").agg(
        gaps.alias("gaps"), *(F.sum(name).alias(name) for name in counts)
    )
    return join_summary(
        conv_counts_df,
        traced_df.groupBy("conv_id").agg(F.sum("cost").alias("cost")),
        ["conv_id"],
    )
