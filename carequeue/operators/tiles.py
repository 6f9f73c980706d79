"""Tiling that distributes the pairwise comparisons of a skewed group across tasks without missing any pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from carequeue.functions.columns import ColumnOrName, column
from carequeue.session import TILE_ROWS, get_shuffle_partitions
from carequeue.sources.scratch import materialize

TILE_PAIR_COLUMNS = ("low_tile", "high_tile")


def assign_tile(hash_key: ColumnOrName, tiles: ColumnOrName) -> Column:
    """Hash ``hash_key`` to a 0-based tile index, where ``tiles`` is the number of tiles in its group."""
    return pmod(xxhash64(hash_key), column(tiles))


def in_tile_pairs(
    rows: DataFrame, tile: str, tiles: str, leading: str | None = None
) -> DataFrame:
    """Replicate each row for every tile pair (``low_tile``, ``high_tile``) that includes its own ``tile``.

    Any two rows of a group are then colocated in the pair of their two tiles, and no pair holds more than two tiles'
    rows. With ``leading``, only pairs that include one of the first ``leading`` tiles are generated.
    """
    num_partners = (
        when(col(tile) < col(leading), col(tiles)).otherwise(col(leading))
        if leading
        else col(tiles)
    )
    replicated_df = rows.withColumn(
        "_partner", explode(sequence(lit(0), num_partners - 1))
    )
    low_col, high_col = TILE_PAIR_COLUMNS
    return replicated_df.withColumns(
        {low_col: least(tile, "_partner"), high_col: greatest(tile, "_partner")}
    ).drop("_partner")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Both inputs are scanned twice, so they should be materialized.

    Adaptive query execution detects skew by input size, so it misses a few thousand rows that produce millions of
    pairs. Here the rows of such a key are salted into tiles, and each pair of left and right tiles is joined separately.
    """
    sides = {"_left": left, "_right": right}
    rows_per_tile = TILE_ROWS.of(left.sparkSession)
    tagged_keys = DataFrame.unionByName(
        *(df.select(*keys, lit(side).alias("_side")) for side, df in sides.items())
    )
    tile_count_exprs = {
        f"{side}_tiles": ceil(count_if(col("_side") == side) / rows_per_tile)
        for side in sides
    }
    tile_counts = tagged_keys.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in tile_count_exprs.items())
    )
    skewed_keys = materialize(
        tile_counts.filter(col("_left_tiles") * col("_right_tiles") > 1), "crowded-keys"
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))

    def salt_and_replicate(this_side: str, other_side: str) -> DataFrame:
        df = (
            sides[this_side]
            .join(skewed_keys, list(keys), "left")
            .fillna(1, list(tile_count_exprs))
        )
        this_tile = assign_tile(
            struct(*sides[this_side].columns), f"{this_side}_tiles"
        ).alias(this_side)
        other_tiles = explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)).alias(
            other_side
        )
        salted_df = df.select(*sides[this_side].columns, this_tile, other_tiles)
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, *sides
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )
