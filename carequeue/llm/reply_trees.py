"""Select the highest-scoring branches of reply trees, using self-joins with pointer doubling.

Only ids and running sums are shuffled in the self-joins, and only the selected branches are expanded into turns. The
work is O(messages * log(max depth)), even on skewed data where a single tree holds most of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    struct,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.llm.rows import store
from carequeue.operators.joins import join_summary, get_distinct_keys
from carequeue.operators.ranking import first_per_key, with_row_number, top_n_per_key

_MESSAGE_KEYS = ["conv_id", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Rows with the same turn are ordered by role and text, nulls last.
    """
    order_by = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    numbered_df = with_row_number(
        turns.select("conv_id", "turn", "role", "text"),
        ["conv_id"],
        order_by,
        "message_id",
    )
    parent_id = nullif(col("message_id") - 1, lit(0))
    return numbered_df.select(
        *_MESSAGE_KEYS,
        parent_id.alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of the top ``branches`` root-to-leaf paths in each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; extra columns are
    ignored. The result has ``conv_id``, ``branch`` (from 1), ``branch_score``, ``turn`` (from 0), ``message_id``,
    ``role`` and ``text``.

    A path's score is the mean of its message scores, with null and NaN treated as 0. Ties go to the longer path, then
    to the smaller leaf id. A message whose parent is null or missing is a root. Messages with a null ``message_id`` or
    ``conv_id`` are dropped, as are those whose ancestors form a cycle. Duplicate ids keep the highest-scoring row.
    """
    score = null_as_zero(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
    messages = messages.select(
        *_MESSAGE_KEYS, "parent_id", "role", "text", score
    ).dropna(subset=_MESSAGE_KEYS)
    messages = store(
        first_per_key(
            messages, _MESSAGE_KEYS, [desc("score"), "parent_id", "role", "text"]
        ),
        "messages",
    )
    root_paths_df, jump_tables = _compute_ancestor_paths(messages)

    parents_df = get_distinct_keys(
        messages.select("conv_id", col("parent_id").alias("message_id")), *_MESSAGE_KEYS
    )
    leaves_df = join_summary(root_paths_df, parents_df, _MESSAGE_KEYS, "left_anti")
    leaves_df = leaves_df.withColumn("branch_score", col("total") / col("length"))
    order_by = [desc("branch_score"), desc("length"), "message_id"]
    branch_cols = ["conv_id", "branch", "branch_score"]
    top_leaves_df = top_n_per_key(leaves_df, ["conv_id"], order_by, branches, "branch")
    paths_df = top_leaves_df.select(
        *branch_cols, "message_id", (col("length") - 1).alias("turn")
    )

    # Each iteration halves the jump distance and adds every message's ancestor, which visits each turn exactly once.
    for level, jump_df in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            *alias_columns(message_id="above", turn=col("turn") - 2**level)
        )
        self_and_ancestor = inline(array(struct("message_id", "turn"), ancestor))
        paths_df = (
            paths_df.join(jump_df, _MESSAGE_KEYS, "left")
            .select(*branch_cols, self_and_ancestor)
            .filter(col("turn") >= 0)
        )
    return paths_df.join(messages, _MESSAGE_KEYS).select(
        *branch_cols, "turn", "message_id", "role", "text"
    )


def _compute_ancestor_paths(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each message's path to its root, and jump tables that map each
    message to its ancestor (``above``) at distance 1, 2, 4 and so on.
    """
    reached_root = col("above").isNull()
    paths_df = messages.select(
        *_MESSAGE_KEYS,
        *alias_columns(above="parent_id", length=lit(1).cast("long"), total="score"),
    )
    resolved_df = paths_df.filter(reached_root)
    pending_df = paths_df.filter(~reached_root)
    jump_tables = []
    pending_count = pending_df.count()
    prev_count = None
    # If an iteration resolves no messages, all remaining paths lead into cycles.
    while pending_count and pending_count != prev_count:
        jump_tables.append(pending_df.select(*_MESSAGE_KEYS, "above"))
        ancestors_df = resolved_df.unionByName(pending_df).toDF(
            "conv_id", "above", "_above", "_length", "_total"
        )
        sums = {
            name: col(name) + null_as_zero(f"_{name}") for name in ("length", "total")
        }
        paths_df = pending_df.join(ancestors_df, ["conv_id", "above"], "left").select(
            *_MESSAGE_KEYS, *alias_columns(above="_above", **sums)
        )
        paths_df = store(paths_df, "reply-paths")
        resolved_df = resolved_df.unionByName(paths_df.filter(reached_root))
        pending_df = paths_df.filter(~reached_root)
        pending_count, prev_count = pending_df.count(), pending_count
    return resolved_df, jump_tables
