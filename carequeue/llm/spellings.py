"""Group rare spellings under frequent words at edit distance one, using PartEnum signatures (Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", 2006).

A word's letters form a multiset, encoded as a binary vector with a dimension for the first "e", the second "e" and so
on. An insertion or deletion changes one dimension, and a substitution changes two. The dimensions are partitioned into
parts, and a vector gets one signature for each choice of two excluded parts: its projection onto the remaining parts.
Two vectors within Hamming distance two therefore always share a signature and can be found with an equi-join.

Anagrams have the same vector, so only distinct multisets are joined. Each candidate pair determines which letter is
removed and which is inserted. It is verified by applying that edit to the words on one side and looking up the results,
which avoids a cross join between two large anagram classes.
"""

from __future__ import annotations

import string
import sys
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    bit_count,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    decode,
    explode,
    explode_outer,
    inline,
    inline_outer,
    length,
    levenshtein,
    lit,
    lpad,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.llm.expressions import nested_literal
from carequeue.llm.rows import store
from carequeue.operators.filters import all_of
from carequeue.operators.graphs import find_roots
from carequeue.operators.joins import fits_broadcast
from carequeue.operators.tiles import TILE_PAIR_COLUMNS, in_tile_pairs, assign_tile
from carequeue.session import TILE_ROWS, get_shuffle_partitions
from carequeue.sources.scratch import frees_scratch

LATIN_LETTER = "[A-Za-zÀ-ÿ]"

_DISTANCE = 2
# Each vector is XOR-folded into the bits of these columns. Folding never increases the Hamming distance.
_VECTOR = ("low_bits", "middle_bits", "high_bits")
_BITS = 64
# Each repeat of a letter is offset by the alphabet size so that common dimensions map to distinct bits.
_STRIDE = len(string.ascii_lowercase)


def extract_letter_runs(
    documents: DataFrame,
    least_letters: int = 1,
    letter_pattern: str = LATIN_LETTER,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word``, with A-Z lowercased, for each maximal run of at least ``least_letters`` letters.

    Texts are read in full. Null or empty texts yield no rows, duplicate rows are not deduplicated, and null ids are
    kept. Extra columns are ignored.
    """
    runs = explode(
        regexp_extract_all(
            text_column, lit(f"{letter_pattern}{{{least_letters},}}+"), 0
        )
    )
    words = documents.select(id_column, runs.alias("word"))
    return words.withColumn(
        "word", translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


@frees_scratch
def group_spellings(
    occurrences: DataFrame,
    least_letters: int = 7,
    least_count: int = 2,
    dominance: int = 10,
    parts: int = 6,
    word_column: str = "word",
) -> DataFrame:
    """Return each ``word`` that meets the minimum length and occurrence count ``n``, with its canonical spelling.

    ``n_near`` counts the words that differ from it by one inserted, deleted or substituted code point. The most
    frequent of these, with ties broken by code-point order, is its ``form`` if that word's count ``form_n`` is at least
    ``dominance`` times ``n``; otherwise both are null. ``root`` is the word reached by following forms transitively.

    Every row counts as an occurrence, including duplicates, and empty input gives an empty result. Null and empty words
    are dropped, there is no maximum word length, and extra columns are ignored.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    # Check the length once per distinct word. Spark would push a separate filter down and run it on every occurrence.
    count = when(length("word") >= max(1, least_letters), F.count("*"))
    words = (
        occurrences.select(col(word_column).alias("word"))
        .groupBy("word")
        .agg(count.alias("n"))
    )
    words = store(words.filter(col("n") >= least_count), "word-counts")

    def build_edge(src: str, dst: str) -> Column:
        neighbour = struct(*alias_columns(rarity=-col(f"{dst}.n"), word=f"{dst}.word"))
        return struct(*alias_columns(word=f"{src}.word", neighbour=neighbour))

    edges = find_one_edit_pairs(words, parts).select(
        inline(array(build_edge("one", "other"), build_edge("other", "one")))
    )
    best_neighbours = edges.groupBy("word").agg(
        *alias_columns(n_near=F.count("*"), best=F.min("neighbour"))
    )
    form = when(-col("best.rarity") >= dominance * col("n"), col("best"))
    form_columns = alias_columns(
        form=form["word"], n="n", n_near=null_as_zero("n_near"), form_n=-form["rarity"]
    )
    word_forms = store(
        words.join(best_neighbours, "word", "left").select("word", *form_columns),
        "word-forms",
    )

    roots = find_roots(
        word_forms.select(*alias_columns(node="word", parent="form")).dropna()
    ).withColumnRenamed("node", "word")
    root = coalesce("root", "word").alias("root")
    return word_forms.join(roots, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, parts: int = 6) -> DataFrame:
    """Return each pair of rows whose ``word`` values are at edit distance one, once, as structs ``one`` and ``other``.

    ``words`` must be materialized, with one row per word and no null words. Increasing ``parts`` produces more
    signatures and fewer false positives, but does not affect the result.
    """
    word_letters = words.select(
        "word", array_join(sort_array(split("word", "")), "").alias("letters")
    )
    edits = _pairs_to_edits(near_multisets(letter_vectors(word_letters), parts))

    # Shuffle only hashes, since a long word can have as many edit variants as it has letters.
    variants = _generate_edit_variants(word_letters.join(edits, "letters"))
    pairs = variants.select(
        *alias_columns(one_hash=xxhash64("word"), other_hash=xxhash64("edited"))
    )
    for side in ("other", "one"):
        lookup = words.select(
            xxhash64("word").alias(f"{side}_hash"), struct("*").alias(side)
        )
        pairs = pairs.join(lookup, f"{side}_hash")
    return pairs.filter(levenshtein("one.word", "other.word", 1) == 1).select(
        "one", "other"
    )


def letter_vectors(word_letters: DataFrame) -> DataFrame:
    """Return each distinct string of sorted ``letters`` with its count of ``words``, its ``length`` and its bit vector.

    The ``sum`` of its code points and the sum of their ``squares`` later identify the letters in which a pair differs.
    """
    runs = regexp_extract_all("letters", lit(r"(?s)(.)\1*+"), 0)
    multisets = (
        word_letters.groupBy("letters")
        .agg(F.count("*").alias("words"))
        .withColumn("run", explode_outer(runs))
    )
    dimensions = multisets.select(
        "letters",
        "words",
        null_as_zero(F.ascii("run")).cast("long").alias("letter"),
        sequence(lit(1), length("run")).alias("occurrences"),
    )

    def xor_fold(column_index: int) -> Column:
        def flip_bit(bits: Column, occurrence: Column) -> Column:
            position = (col("letter") + _STRIDE * occurrence) % (
                _BITS * len(_VECTOR)
            ) - _BITS * column_index
            bit = call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
            return when(position.between(0, _BITS - 1), bits.bitwiseXOR(bit)).otherwise(
                bits
            )

        return bit_xor(
            null_as_zero(aggregate("occurrences", lit(0).cast("long"), flip_bit))
        )

    letter = col("letter")
    count = null_as_zero(array_size("occurrences"))
    sums = alias_columns(
        length=F.sum(count),
        sum=F.sum(count * letter),
        squares=F.sum(count * letter * letter),
    )
    vector_columns = [
        xor_fold(column_index).alias(name) for column_index, name in enumerate(_VECTOR)
    ]
    return store(
        dimensions.groupBy("letters", "words").agg(*sums, *vector_columns),
        "letter-vectors",
    )


def build_part_masks(parts: int) -> list[int]:
    """Return each part's bitmask as a signed integer. The same masks apply to every column of the vector."""
    if not _DISTANCE < parts <= _BITS:
        raise ValueError(f"a vector is cut into {_DISTANCE + 1} to {_BITS} parts")
    masks = (
        sum(1 << bit for bit in range(part, _BITS, parts)) for part in range(parts)
    )
    return [mask - (mask >> (_BITS - 1) << _BITS) for mask in masks]


def near_multisets(vectors: DataFrame, parts: int) -> DataFrame:
    """Return each pair of ``letter_vectors`` within Hamming distance two, once, as structs ``one`` and ``other``.

    To handle skew, the bucket of a frequent signature is split into tiles and each tile pair is joined separately.
    """
    masks = nested_literal(build_part_masks(parts), "array<long>")
    choices = nested_literal(
        list(combinations(range(parts), _DISTANCE)), "array<array<int>>"
    )

    def get_excluded_parts(choice_column: str) -> list[Column]:
        return [choices[col(choice_column)][i] for i in range(_DISTANCE)]

    def project(bits: Column, choice_column: str) -> Column:
        return reduce(
            Column.bitwiseAND,
            (bitwise_not(masks[part]) for part in get_excluded_parts(choice_column)),
            bits,
        )

    signatures = vectors.withColumn(
        "choice", explode(sequence(lit(0), size(choices) - 1))
    )
    signatures = signatures.withColumn(
        "signature",
        xxhash64("choice", *(project(col(name), "choice") for name in _VECTOR)),
    )

    spark = vectors.sparkSession
    join_keys = ["signature", "choice", *TILE_PAIR_COLUMNS]
    tile_counts = signatures.groupBy("signature").agg(
        ceil(F.count("*") / TILE_ROWS.of(spark)).alias("tiles")
    )
    hot_keys = store(tile_counts.filter(col("tiles") > 1), "crowded-signatures")
    tiled = signatures.join(
        broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys,
        "signature",
        "left",
    )
    tiled = in_tile_pairs(
        tiled.fillna(1, "tiles").withColumn("tile", assign_tile("letters", "tiles")),
        "tile",
        "tiles",
    )
    tiled = tiled.drop("tiles").repartition(get_shuffle_partitions(spark), *join_keys)

    def build_struct(side: str, *names: str) -> Column:
        return struct(*(f"{side}.{name}" for name in names))

    diff_bits = [
        col(f"one.{name}").bitwiseXOR(col(f"other.{name}")) for name in _VECTOR
    ]
    combined_diff = reduce(Column.bitwiseOR, diff_bits)
    # A pair differing in fewer than two parts shares several signatures. Keep the one that excludes the lowest parts.
    excluded_parts = enumerate(get_excluded_parts("one.choice"))
    dedup_conditions = (
        (part == i) | (combined_diff.bitwiseAND(masks[part]) != 0)
        for i, part in excluded_parts
    )
    conditions = [
        *(col(f"one.{key}") == col(f"other.{key}") for key in join_keys),
        sum(map(bit_count, diff_bits)) <= _DISTANCE,
        col("one.tile") + col("other.tile")
        == sum(col(f"one.{tile}") for tile in TILE_PAIR_COLUMNS),
        project(combined_diff, "one.choice") == 0,
        *dedup_conditions,
        build_struct("one", "length", "words", "letters")
        < build_struct("other", "length", "words", "letters"),
    ]
    pairs = tiled.alias("one").join(
        tiled.alias("other").hint("merge"), all_of(conditions)
    )
    return pairs.select(
        *(build_struct(side, *vectors.columns).alias(side) for side in ("one", "other"))
    )


def _pairs_to_edits(pairs: DataFrame) -> DataFrame:
    """For each pair one edit apart, return one side's ``letters``, the old letter ``goes`` and the new one ``comes``.

    A letter is deleted from the longer side, or substituted on the side with fewer words. If one side has x where the
    other has y (x is 0 for a deletion), the sums differ by x - y and the sums of squares by (x - y)(x + y).
    """
    difference = col("one.sum") - col("other.sum")
    total = null_as_zero(
        try_divide(col("one.squares") - col("other.squares"), difference)
    )
    sides = alias_columns(
        one="one.letters",
        other="other.letters",
        deletes=col("one.length") < col("other.length"),
    )
    # Materialize first, or Spark would push the expressions below into the join's innermost loop.
    pairs = store(
        pairs.select(
            *sides, *alias_columns(difference=difference, total=total.cast("long"))
        ),
        "near-multisets",
    )

    def decode_letter(sign: int) -> Column:
        return _decode_code_point(
            shiftright(col("total") + sign * col("difference"), 1)
        )

    def remove_letter(letters_column: str, letter_column: str) -> Column:
        position = F.position(letter_column, letters_column)
        return when(
            position > 0,
            overlay(letters_column, lit(""), position, length(letter_column)),
        )

    # Exploding a single-element array stops Spark from decoding the letters again for each reference.
    letters = struct(
        *alias_columns(
            x=when(col("deletes"), "").otherwise(decode_letter(1)), y=decode_letter(-1)
        )
    )
    verified = pairs.select("*", inline_outer(array(letters))).filter(
        remove_letter("one", "x") == remove_letter("other", "y")
    )
    deletion = struct(*alias_columns(letters="other", goes="y", comes="x"))
    edit = when(col("deletes"), deletion).otherwise(
        struct(*alias_columns(letters="one", goes="x", comes="y"))
    )
    return verified.select(edit.alias("edit")).select("edit.*")


def _decode_code_point(code_point: Column) -> Column:
    """Decode a code point, or return null if it is invalid. A BOM is prepended, as the character may itself be one."""
    is_valid = code_point.between(0, sys.maxunicode) & ~code_point.between(
        0xD800, 0xDFFF
    )
    encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return when(is_valid, decode(encoded, "UTF-32"))


def _generate_edit_variants(words: DataFrame) -> DataFrame:
    """Return each distinct ``edited`` variant of ``word`` made by replacing one ``goes`` letter with ``comes``."""
    positions = words.select(
        "*", posexplode(split("word", "")).alias("before", "letter")
    )
    is_duplicate = (
        (col("comes") == "")
        & (col("before") > 0)
        & (substring("word", "before", 1) == col("goes"))
    )
    positions = positions.filter((col("letter") == col("goes")) & ~is_duplicate)
    return positions.select(
        "word", overlay("word", "comes", col("before") + 1, 1).alias("edited")
    )
