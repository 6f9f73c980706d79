"""Load a source table from a dump of CSV files, in the dialect defined by ``carequeue.sources.export``."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from carequeue.functions.columns import alias_columns
from carequeue.operators.filters import all_of
from carequeue.sources.csv_records import MAX_HEADER_LENGTH, CsvFiles
from carequeue.sources.export import csv_read_options, generate_sentinel
from carequeue.sources.flat import declared_columns, list_fields
from carequeue.sources.layout import (
    EVIDENCE,
    LOADED,
    MONTH_COLUMN,
    REJECTED,
    SourceTable,
)
from carequeue.sources.schemas import (
    SCHEMAS,
    TEXT,
    SourceError,
    find_missing_columns,
    raise_on_errors,
)
from carequeue.sources.scratch import ScratchScope
from carequeue.sources.tables import StoredTable
from carequeue.sources.warehouse import Warehouse

_MAX_FILES_IN_ERROR = 5
# from_csv always treats this character as the line separator, regardless of its options.
_PARSER_LINE_END = "\uffff"


@dataclass(frozen=True)
class LoadResult:
    """Records that match the table schema, plus the ``source_file`` and ``raw_record`` of rejected records."""

    loaded: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class _CsvLayout:
    """The layout shared by files with the same header: their columns, and whether they use CRLF line endings."""

    number: int
    columns: tuple[str, ...]
    has_returns: bool


def _detect_layouts(files: CsvFiles, table: str) -> list[_CsvLayout]:
    """Return one layout per distinct header. Fails before any record is read if a header is missing a column."""
    layouts = []
    for layout_id, header, file in (
        files.headers.groupBy("layout", "header").agg(F.min("file")).collect()
    ):
        if header is None:
            raise SourceError(
                f"the header of {unquote(file)} is longer than {MAX_HEADER_LENGTH} bytes"
            )
        columns = tuple(next(csv.reader([header])))
        raise_on_errors(
            [
                f"{error} in {unquote(file)}"
                for error in find_missing_columns(table, columns)
            ]
        )
        layouts.append(_CsvLayout(layout_id, columns, header.endswith("\r")))
    return layouts


def _parse_record(table: str, layout: _CsvLayout) -> Column:
    """Parse ``record`` into a single-element array of a struct: the fields in schema order, plus ``is_unreadable``."""
    array_fields = list_fields(SCHEMAS[table])
    types = {
        field.name: TEXT if field in array_fields else field.dataType
        for field in SCHEMAS[table]
    }
    # Prepend a dummy field, because the parser would treat a leading U+FEFF as a byte order mark.
    names = ["_front", *map(str.lower, layout.columns), "_unreadable"]
    schema = StructType(
        [
            StructField(f"field_{index}", types.get(name, TEXT))
            for index, name in enumerate(names)
        ]
    )
    options = csv_read_options() | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": schema.names[-1],
    }
    line_end = lit(_PARSER_LINE_END)
    sentinel = lit(generate_sentinel())
    line = concat(lit(","), replace("record", line_end, sentinel), line_end)

    def reorder_to_schema(fields: Column) -> Column:
        values = {name: fields[schema.names[names.index(name)]] for name in types}
        unescaped = {
            name: replace(values[name], sentinel, line_end)
            for name in types
            if types[name] == TEXT
        }
        return struct(
            *alias_columns(
                **values | unescaped, is_unreadable=fields[schema.names[-1]].isNotNull()
            )
        )

    return transform(
        array(from_csv(line, schema.simpleString(), options)), reorder_to_schema
    )


def _parse_typed_records(
    records: DataFrame, table: str, layouts: list[_CsvLayout]
) -> DataFrame:
    """Parse records into the table's schema, populating ``source_file`` and ``raw_record`` for malformed records."""
    record = col("record")
    crlf_layout_ids = [layout.number for layout in layouts if layout.has_returns]
    has_trailing_cr = col("layout").isin(crlf_layout_ids) & record.endswith("\r")
    records = records.withColumn(
        "record",
        when(has_trailing_cr, left(record, length(record) - 1)).otherwise(record),
    )
    fields = coalesce(
        *(
            when(col("layout") == layout.number, _parse_record(table, layout))
            for layout in layouts
        )
    )
    records = records.filter(record != "").select(
        "file", "record", inline_outer(fields)
    )

    array_fields = list_fields(SCHEMAS[table])
    arrays_valid = all_of(
        isnull(field.name) | from_json(field.name, field.dataType).isNotNull()
        for field in array_fields
    )
    is_rejected = col("is_unreadable") | ~arrays_valid
    rejection_columns = alias_columns(
        source_file=when(is_rejected, col("file")), raw_record=when(is_rejected, record)
    )
    return records.select(*declared_columns(table, "PERMISSIVE"), *rejection_columns)


def load_csv_dump(
    spark: SparkSession, table: str, dump_path: str, output: str
) -> LoadResult:
    """Load the files at ``dump_path`` into the stored table at ``output``, overwriting any previous load.

    Column order may vary between files, and extra columns are ignored. If any field fails to parse as its type, the
    whole record is rejected. Loaded and rejected records are published together and account for every record in the
    dump, excluding empty lines. A stray quote fails the load instead, because it makes record boundaries ambiguous.

    Multiline records are supported, and large files are still split across tasks. Only decompressing a non-splittable
    file, such as gzip, runs in a single task. Scratch files are deleted when the load ends.
    """
    with ScratchScope() as scope:
        files = CsvFiles(spark, dump_path)
        layouts = _detect_layouts(files, table)
        if not layouts:
            raise SourceError(f"there are no files with a header in {dump_path}")
        malformed_files = (
            files.with_stray_quotes().orderBy("file").take(_MAX_FILES_IN_ERROR)
        )
        raise_on_errors(
            [f"{unquote(row.file)} has a stray quote" for row in malformed_files]
        )
        SourceTable(spark, output, table).store(
            _parse_typed_records(files.records(), table, layouts)
        )
        scope.keep_only()
    return read_load_result(spark, output)


def read_load_result(spark: SparkSession, path: str) -> LoadResult:
    """Read the latest load that ``load_csv_dump`` wrote to ``path``."""
    stored_table = StoredTable(spark, path)
    return LoadResult(
        stored_table.read(LOADED).drop(MONTH_COLUMN, *EVIDENCE),
        stored_table.read(REJECTED).select(*EVIDENCE),
    )


def open_loads(spark: SparkSession, folder: str) -> Warehouse:
    """Open the tables loaded into ``<folder>/<table>`` as a warehouse."""
    return Warehouse.from_store(spark, folder)
