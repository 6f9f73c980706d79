"""String similarity self-join that finds all pairs within edit distance 2 without a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    split,
    substr,
    substring,
    xxhash64,
)

from carequeue.functions.columns import alias_columns
from carequeue.session import MAX_DIRECT_JOIN_MATCHES
from carequeue.sources.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1

# Pairs of segment index and shift from the segment's original position. Only edits in earlier segments can shift it.
_INDEX_PLACEMENTS = [[segment, 0] for segment in range(_NUM_SEGMENTS)]
_PROBE_PLACEMENTS = [
    [segment, shift]
    for segment in range(_NUM_SEGMENTS)
    for shift in range(-segment, segment + 1)
]


def find_similar_texts(df: DataFrame, blocking_key: str, text_col: str) -> DataFrame:
    """Return each pair of distinct texts in a block within ``MAX_EDITS`` once, as ``text_a`` < ``text_b`` and ``distance``.

    Two edits leave at least one of a text's three segments intact. Each text is therefore indexed by its segments, and
    probes for the segments that an equally long or shorter match could have (Li, Deng, Wang and Feng, "Pass-Join", 2011).

    Comparison is deferred for hot segments shared by many texts, such as a common first name. The segment is removed
    and the process repeats on the remainders, since the remainders of a matching pair are still within two edits.
    """
    texts = df.select(blocking_key, col(text_col).alias("_text")).distinct()
    texts = materialize(texts.withColumn("_letters", _char_bitmask("_text")), "texts")
    index_df = texts.select(
        "*", *alias_columns(_rest="_text", _key=xxhash64(blocking_key), _surplus=lit(0))
    )
    probe_df = index_df.withColumn(
        "_surplus", explode(sequence(lit(0), lit(MAX_EDITS)))
    )
    match_dfs = []
    while True:
        index_df, probe_df = _extract_segment(
            index_df, _INDEX_PLACEMENTS
        ), _extract_segment(probe_df, _PROBE_PLACEMENTS)
        key_counts = (
            index_df.filter(F.length("_rest") > MAX_EDITS).groupBy("_key").count()
        )
        skewed_keys = key_counts.filter(
            col("count") > MAX_DIRECT_JOIN_MATCHES.of(df.sparkSession)
        ).select("_key")
        skewed_keys, metrics = materialize_with_metrics(
            skewed_keys, "crowded-segments", keys=count("*")
        )
        match_dfs.append(
            _match_candidate_pairs(
                index_df.join(skewed_keys, "_key", "left_anti"), probe_df, blocking_key
            )
        )
        if not metrics["keys"]:
            return reduce(DataFrame.unionByName, match_dfs).distinct()
        index_df, probe_df = (
            materialize(
                side_df.join(skewed_keys, "_key", "left_semi").distinct(),
                "crowded-texts",
            )
            for side_df in (index_df, probe_df)
        )


def _extract_segment(df: DataFrame, placements: list[list[int]]) -> DataFrame:
    """Remove a segment from ``_rest`` and hash it into ``_key``, producing one row per feasible placement.

    Segment boundaries are computed for a text that is ``_surplus`` characters shorter than ``_rest``.
    """
    segment = col("_placement")[0]
    shift = col("_placement")[1]
    length = F.length("_rest") - col("_surplus")
    start, end = (
        (length * boundary / _NUM_SEGMENTS).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    within_edit_budget = F.abs(col("_surplus") - shift) <= MAX_EDITS - segment
    updated_cols = {
        "_key": xxhash64(
            "_key", length, segment, substring("_rest", start + 1, end - start)
        ),
        "_rest": concat(left("_rest", start), substr("_rest", end + 1)),
    }
    exploded_df = df.withColumn("_placement", explode(lit(placements)))
    return (
        exploded_df.filter(within_edit_budget & (length >= 0) & (start >= 0))
        .withColumns(updated_cols)
        .drop("_placement")
    )


def _char_bitmask(text_col: str) -> Column:
    """Return a bitmask of the characters in a text. One edit clears at most one bit and sets at most one."""

    def set_char_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.ascii(char) % 64)
        )

    return aggregate(split(text_col, ""), lit(0).cast("long"), set_char_bit)


def _match_candidate_pairs(
    index_df: DataFrame, probe_df: DataFrame, blocking_key: str
) -> DataFrame:
    """Return pairs that share a key and are within ``MAX_EDITS``. Levenshtein is slow, so prefilter on character bitmasks."""

    def is_mask_diff_within_limit(mask_col: str, other_mask_col: str) -> Column:
        return (
            bit_count(col(mask_col).bitwiseAND(bitwise_not(other_mask_col)))
            <= MAX_EDITS
        )

    other_df = probe_df.select(
        "_key",
        blocking_key,
        *alias_columns(
            _other="_text", _other_letters="_letters", _longer_by="_surplus"
        ),
    )
    is_canonical_order = (col("_longer_by") > 0) | (col("_text") < col("_other"))
    has_similar_chars = is_mask_diff_within_limit(
        "_letters", "_other_letters"
    ) & is_mask_diff_within_limit("_other_letters", "_letters")
    candidates = index_df.join(other_df, ["_key", blocking_key]).filter(
        has_similar_chars & is_canonical_order
    )
    pairs = candidates.select(
        blocking_key,
        *alias_columns(
            text_a=least("_text", "_other"),
            text_b=greatest("_text", "_other"),
            distance=levenshtein("_text", "_other", MAX_EDITS),
        ),
    )
    return pairs.filter(col("distance") >= 0)
