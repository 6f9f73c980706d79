"""Access to a site's source tables and the two lookups that nearly every job needs: code names and master records."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from copy import copy
from datetime import date
from functools import cache, cached_property
from os import PathLike
from typing import Any
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, lit, map_from_entries

from carequeue.functions.columns import ColumnOrName, alias_columns
from carequeue.operators.joins import fits_broadcast
from carequeue.operators.sieves import BloomFilter
from carequeue.session import MAX_INLINE_CODES, apply_defaults
from carequeue.sources.folders import Folder
from carequeue.sources.layout import SourceTable, month_partition_filter
from carequeue.sources.masters import MasterFile
from carequeue.sources.schemas import (
    SCHEMAS,
    SourceError,
    find_missing_columns,
    raise_on_errors,
)

# Spark map lookups are linear scans, so a join is faster for code sets larger than this.
_MAX_INLINE_SET_SIZE = 64


class Warehouse:
    """The twelve source tables, independent of storage. Each is loaded and checked for missing columns on first use.

    ``load`` loads a table by name. ``state`` returns a fingerprint of the tables' current content, used by ``version``;
    by default every warehouse is treated as distinct. ``notes`` returns the layout metadata of a ``SourceTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        state: Callable[[], object] = uuid4,
        notes: Callable[[str], Mapping[str, Any]] = lambda _: {},
    ) -> None:
        apply_defaults(spark)
        self.spark = spark
        self._load = load
        self._state = state
        self._notes = notes
        self._tables: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        # Lookups so far that were too large to broadcast and need a shuffle join.
        self.shuffled_lookups: set[str] = set()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> Warehouse:
        """Open tables stored under ``path`` as ``<table>.parquet`` or ``<table>.orc``, each a file or a directory."""
        return cls(
            spark,
            lambda name: spark.read.format(file_format).load(
                f"{path}/{name}.{file_format}"
            ),
            lambda: (
                path,
                [
                    Folder(spark, path).state(f"{name}.{file_format}")
                    for name in SCHEMAS
                ],
            ),
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, version: str | None = None
    ) -> Warehouse:
        """Open tables or views in the Spark catalog. Pass their data ``version`` to let an interrupted run resume."""
        return cls(
            spark,
            lambda name: spark.table(f"{database}.{name}"),
            lambda: (database, version or uuid4()),
        )

    @classmethod
    def from_store(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open tables stored in the ``SourceTable`` layout at ``<folder>/<table>``."""

        @cache
        def get_source_table(name: str) -> SourceTable:
            return SourceTable(spark, f"{folder}/{name}", name)

        return cls(
            spark,
            lambda name: get_source_table(name).loaded(),
            lambda: [get_source_table(name).paths for name in SCHEMAS],
            lambda name: get_source_table(name).notes,
        )

    def replacing(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with the given tables overridden. Cached code names are reused if still valid."""
        warehouse = Warehouse(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.as_stored(name),
            notes=lambda name: {} if name in overrides else self._notes(name),
        )
        if "code_name" not in overrides and "_code_sets" in vars(self):
            warehouse._code_sets = self._code_sets
        return warehouse

    def sifting(self, bloom_filter: BloomFilter, **keys: str) -> Warehouse:
        """Return a copy that applies a Bloom filter to each table named in ``keys``, on the given key column."""

        def load(name: str) -> DataFrame:
            return (
                bloom_filter.sift(self._checked(name), keys[name])
                if name in keys
                else self.as_stored(name)
            )

        warehouse = copy(self)
        warehouse._load, warehouse._tables, warehouse.version = load, {}, uuid4().hex
        return warehouse

    def serving(self, *dfs: DataFrame) -> Warehouse:
        """Return a copy for enriching ``dfs``. Its master lookups may be pruned to the ids that they reference."""
        warehouse = copy(self)
        warehouse.master_file, warehouse.shuffled_lookups = (
            self.master_file.serving(*dfs),
            set(),
        )
        return warehouse

    @cached_property
    def version(self) -> str:
        """A short hash that differs between two warehouses unless their tables are known to be identical."""
        return hashlib.sha256(repr(self._state()).encode()).hexdigest()[:16]

    def as_stored(self, name: str) -> DataFrame:
        """Return a table with all of its columns, without schema validation."""
        if name not in self._tables:
            try:
                self._tables[name] = self._load(name)
            except (AnalysisException, FileNotFoundError) as error:
                raise SourceError(f"table {name} is missing") from error
        return self._tables[name]

    def table(
        self, name: str, extra_columns: bool = False, since: date | None = None
    ) -> DataFrame:
        """Return a table's declared columns, plus any undeclared ones if ``extra_columns`` is set.

        Pass ``since`` if only rows with a null date or a date on or after that day are needed. Earlier partitions are
        then pruned if the table is partitioned by month. The caller must still apply its own filter.
        """
        df = self._checked(name)
        declared_columns = SCHEMAS[name].names
        if since and self._notes(name).get("by_month"):
            df = df.filter(month_partition_filter(since))
        return (
            df
            if extra_columns or df.columns == declared_columns
            else df.select(*declared_columns)
        )

    def _checked(self, name: str) -> DataFrame:
        df = self.as_stored(name)
        raise_on_errors(find_missing_columns(name, df.columns))
        return df

    def largest_group(self, name: str) -> int | None:
        """Return the row count of the table's largest ranking group, if it was recorded at write time."""
        return self._notes(name).get("largest_group")

    def broadcast_if_small(self, table_name: str, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``rows`` if the named table is small enough. ``rows`` must be no larger than it."""
        return self._as_lookup(table_name, rows, self._is_small(table_name))

    def _as_lookup(self, name: str, rows: DataFrame, is_small: bool) -> DataFrame:
        if is_small:
            return broadcast(rows)
        self.shuffled_lookups.add(name)
        return rows

    def _is_small(self, table_name: str) -> bool:
        if table_name not in self._small:
            self._small[table_name] = fits_broadcast(self.as_stored(table_name))
        return self._small[table_name]

    @cached_property
    def master_file(self) -> MasterFile:
        return MasterFile(self.table("master_file"))

    def master(self, rows: DataFrame, key: str, **columns: ColumnOrName) -> DataFrame:
        """Left join columns from the master record whose id is in the ``key`` column. Unmatched rows get nulls.

        Each keyword names an output column, so the master file can be joined several times in different roles.
        """
        return rows.join(self.master_records(key, **columns), key, "left")

    def master_records(self, key: str, **columns: ColumnOrName) -> DataFrame:
        """Return the lookup table that ``master`` joins to, with a broadcast hint if it is small enough."""
        return self._as_lookup(key, *self.master_file.lookup(key, columns))

    def code_names(self) -> DataFrame:
        """Return one ``name`` per ``code_set`` and ``code``, taking the minimum if the source lists several."""
        codes = self.table("code_name").dropna()
        # Coalesce a small table to one partition so the aggregation needs no shuffle.
        codes = codes.coalesce(1) if self._is_small("code_name") else codes
        return codes.groupBy("code_set", "code").agg(F.min("name").alias("name"))

    def decode(self, rows: DataFrame, **codes: str | tuple[str, str]) -> DataFrame:
        """Add name columns for the given codes. A null or unknown code gets a null name.

        Each keyword names an output column. Its value is the code column, or a ``(column, code_set)`` tuple if their
        names differ. Small code sets are inlined in the plan as map lookups; the others are joined. Both use the
        deduplicated ``code_names``, so neither causes row fan-out.
        """
        inline_lookups = {}
        for output_col, source in codes.items():
            code_col, code_set = (source, source) if isinstance(source, str) else source
            if (
                self._code_sets is not None
                and len(self._code_sets[code_set]) <= _MAX_INLINE_SET_SIZE
            ):
                inline_lookups[output_col] = _lookup_code_name(
                    self._code_sets[code_set], code_col
                )
            else:
                lookup_df = self.code_names().filter(col("code_set") == code_set)
                lookup_df = lookup_df.select(
                    *alias_columns(**{code_col: "code", output_col: "name"})
                )
                rows = rows.drop(output_col).join(
                    self.broadcast_if_small("code_name", lookup_df), code_col, "left"
                )
        return rows.withColumns(inline_lookups)

    @cached_property
    def _code_sets(self) -> Mapping[str, dict[int, str]] | None:
        """Names keyed by code set and code, or None if the code table is too large to collect to the driver."""
        max_codes = MAX_INLINE_CODES.of(self.spark)
        entries = self.code_names().take(max_codes + 1)
        if len(entries) > max_codes:
            return None
        code_sets = defaultdict(dict)
        for code_set, code, name in entries:
            code_sets[code_set][code] = name
        return code_sets


def _lookup_code_name(names_by_code: Mapping[int, str], code_col: str) -> Column:
    """Look up a code in a constant map, passed as a single JSON literal that Spark parses once during planning."""
    entries_json = json.dumps(
        [{"code": code, "name": name} for code, name in sorted(names_by_code.items())]
    )
    return map_from_entries(
        from_json(lit(entries_json), "array<struct<code: int, name: string>>")
    )[col(code_col)]


Source = str | PathLike | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return ``source`` if it is already a ``Warehouse``; otherwise open it as a directory of Parquet tables."""
    return (
        source
        if isinstance(source, Warehouse)
        else Warehouse.from_folder(spark, str(source))
    )
