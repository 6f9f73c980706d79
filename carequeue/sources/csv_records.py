"""Split CSV files into records block by block, so that even a single file can be processed in parallel.

Quoted fields may contain line breaks, so a block cannot locate its first record boundary in isolation. Each line is
therefore flagged (``turns``) if it toggles the quote state: it starts outside a quoted field and ends inside one, or
vice versa. The toggle count of the preceding blocks determines whether a block starts inside a field. If it does, its
lines up to the first toggle move to the block where their record started. Blocks with only single-line records are not
regrouped.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carequeue.functions.columns import null_as_false, alias_columns, null_as_zero
from carequeue.operators.joins import fits_broadcast
from carequeue.session import MAX_GROUP_ROWS
from carequeue.sources.scratch import materialize

MAX_HEADER_LENGTH = 64 * 1024

# A line that starts at a record boundary ends either outside or inside a quoted field.
_UNCLOSED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+)'
_ENDS_OUTSIDE, _ENDS_INSIDE = (
    rf"\A(?:{_FIELD_PATTERN},)*+{last_field}\z"
    for last_field in (rf"{_FIELD_PATTERN}\r?", _UNCLOSED_FIELD_PATTERN)
)


class CsvFiles:
    """The CSV files at a path, each with a header row. Intermediate results are written to the scratch folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        line_columns = alias_columns(
            file="_metadata.file_path", start="_metadata.file_block_start", line="value"
        )
        self._text = spark.read.text(path, lineSep="\n").select(
            *line_columns, monotonically_increasing_id().alias("number")
        )

    @cached_property
    def headers(self) -> DataFrame:
        """One row per ``file``, with its ``header`` (null if too long) and a ``layout`` hash of that header."""
        line = when(octet_length("line") <= MAX_HEADER_LENGTH, col("line"))
        headers_df = (
            self._text.filter(col("start") == 0)
            .groupBy("file")
            .agg(min_by(line, "number").alias("header"))
        )
        return materialize(
            headers_df.withColumn("layout", xxhash64("header")), "csv-headers"
        )

    def with_stray_quotes(self) -> DataFrame:
        """Return each ``file`` that has an unterminated quoted field or a closing quote in the middle of a field."""
        preceding_window = (
            Window.partitionBy("block")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_inside = (count_if("turns").over(preceding_window) % 2 == 1) != col(
            "starts_inside"
        )
        actual_toggle = when(is_inside, col("leaves")).otherwise(col("enters"))
        quoted_df = self._lines.filter("is_quoted").withColumn(
            "fits", null_as_false(actual_toggle == col("turns"))
        )
        is_valid = bool_and("fits") & (count_if("turns") % 2 == 0)
        return (
            quoted_df.groupBy("file")
            .agg(is_valid.alias("is_sound"))
            .filter(~col("is_sound"))
            .select("file")
        )

    def records(self) -> DataFrame:
        """Return the ``file``, ``layout`` and full ``record`` text of each non-header record. Assumes valid quoting."""
        lines_df = self._lines.withColumn(
            "is_header", col("number").eqNullSafe(col("header_line"))
        )
        is_multiline = col("starts_inside") | col("first_turn").isNotNull()
        single_line_df = lines_df.filter(~is_multiline).select(
            "file", "layout", "is_header", col("line").alias("record")
        )
        return (
            single_line_df.unionByName(_assemble_records(lines_df.filter(is_multiline)))
            .filter(~col("is_header"))
            .drop("is_header")
        )

    @cached_property
    def _lines(self) -> DataFrame:
        """The flagged lines, joined with their block metadata."""
        # Materialize the lines, because a second scan could split the files differently and assign different numbers.
        lines_df = materialize(_marked(self._text), "csv-lines")
        blocks_df = materialize(_blocks(lines_df, self.headers), "csv-blocks")
        return lines_df.join(
            broadcast(blocks_df) if fits_broadcast(blocks_df) else blocks_df, "block"
        )


def _marked(lines_df: DataFrame) -> DataFrame:
    """Add quote-state flags to each line and assign it to a ``block`` small enough for one task to sort.

    ``enters`` and ``leaves`` give the state transition if the line starts outside or inside a quoted field,
    respectively, and are null if it cannot start in that state. ``turns`` is a prediction based on an odd quote count,
    and must be validated once the line's actual starting state is known.
    """

    def ends_inside(line: Column) -> Column:
        return when(line.rlike(_ENDS_OUTSIDE), False).when(
            line.rlike(_ENDS_INSIDE), True
        )

    is_quoted = col("line").contains('"')
    chunk_index = expr(f"number div {MAX_GROUP_ROWS.of(lines_df.sparkSession)}")
    derived_columns = {
        "block": struct(
            *alias_columns(file=xxhash64("file"), start="start", stretch=chunk_index)
        ),
        "is_quoted": is_quoted,
        "enters": is_quoted & ends_inside(col("line")),
        "leaves": is_quoted & ~ends_inside(concat(lit('"'), "line")),
    }
    has_odd_quotes = is_quoted & (regexp_count("line", lit('"')) % 2 == 1)
    is_toggle = when(col("leaves").isNull(), null_as_false("enters")).otherwise(
        has_odd_quotes
    )
    return (
        lines_df.withColumns(derived_columns)
        .withColumn("turns", is_toggle)
        .drop("start")
    )


def _blocks(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Compute whether each block ``starts_inside`` a quoted field, and which block that field was ``opened_in``."""
    first_toggle = F.min(when(col("turns"), col("number")))
    aggregates = alias_columns(
        first_line=F.min("number"), first_turn=first_toggle, turns=count_if("turns")
    )
    blocks_df = (
        lines_df.groupBy("file", "block").agg(*aggregates).join(headers_df, "file")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_columns = alias_columns(
        header_line=when(count("*").over(preceding_window) == 0, col("first_line")),
        starts_inside=null_as_zero(F.sum("turns").over(preceding_window)) % 2 == 1,
        opened_in=F.max(when(col("turns") > 0, col("block"))).over(preceding_window),
    )
    return blocks_df.select("block", "layout", "first_turn", *state_columns)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble each record in the block where it starts, using a single shuffle."""
    is_continuation = col("starts_inside") & ~null_as_false(
        col("number") > col("first_turn")
    )
    lines_df = lines_df.withColumn(
        "home", when(is_continuation, col("opened_in")).otherwise(col("block"))
    )
    running_window = (
        Window.partitionBy("home")
        .orderBy("block", "number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    toggle_count = count_if("turns").over(running_window)
    # The lines of a multiline record share a negative key. Any other line is a full record, keyed by its line number.
    record_key = when(
        col("turns") | (toggle_count % 2 == 1), -shiftright(toggle_count + 1, 1)
    ).otherwise(col("number"))
    record_text = array_join(
        sort_array(collect_list(struct("block", "number", "line")))["line"], "\n"
    )
    grouped = lines_df.withColumn("key", record_key).groupBy(
        "home", "key", "file", "layout"
    )
    return grouped.agg(
        *alias_columns(is_header=bool_or("is_header"), record=record_text)
    ).drop("home", "key")
