"""Denormalize the relations of a site's reporting database into the twelve source tables.

These databases store a record's additional columns in *extension* relations and its lists in *child* relations, and
have a separate relation for each kind of master record and each code set. A site-supplied mapping lists them all.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from carequeue.operators.joins import join_summary
from carequeue.sources.layout import SourceTable
from carequeue.sources.schemas import SCHEMAS, raise_on_errors
from carequeue.sources.warehouse import Warehouse

# The foreign key columns that reference each kind of master record.
MASTER_KINDS = {
    "procedure": ("proc_id",),
    "provider": ("referral_prov_id", "authrzing_prov_id"),
    "department": (
        "refd_to_dept_id",
        "authrzing_dept_id",
        "pat_loc_id",
        "department_id",
        "cur_prim_loc_id",
    ),
    "location": ("refd_to_loc_pos_id", "rev_loc_id"),
    "payor": ("payor_id",),
    "plan": ("benefit_plan_id",),
    "diagnosis": ("dx_id",),
}
# Site ids are only unique within a kind. To avoid collisions, each id is offset by this value times its kind's index in
# MASTER_KINDS. The last 15 digits remain the site's id, and procedure ids, which appear in the worklist, don't change.
IDS_PER_KIND = 10**15

_KIND_BY_COLUMN = {name: kind for kind, names in MASTER_KINDS.items() for name in names}


@dataclass(frozen=True)
class RelationJoin:
    """An extension or child relation to join to a parent relation.

    Attributes:
        relation: Name of the relation to join.
        on: Join keys, mapping each key column of the parent to the matching column of this relation.
        columns: Maps each target column to a SQL expression over this relation.
        into: For a child relation, the array column whose struct fields are given by ``columns``. If omitted, the
            relation is an extension, and a parent record with several matches yields one row per match.
    """

    relation: str
    on: Mapping[str, str]
    columns: Mapping[str, str]
    into: str | None = None


@dataclass(frozen=True)
class TableMapping:
    """Maps a ``relation`` to rows of a source table, with a SQL expression per target column and optional joins."""

    relation: str
    columns: Mapping[str, str]
    attach: Sequence[RelationJoin] = ()

    @property
    def filled(self) -> list[str]:
        joined_columns = (
            name
            for join in self.attach
            for name in ([join.into] if join.into else join.columns)
        )
        return [*self.columns, *joined_columns]


SiteMapping = Mapping[str, Sequence[TableMapping]]
RelationLoader = Callable[[str], DataFrame]


def read_mapping(path: str | Path) -> SiteMapping:
    """Read a TOML file that lists the table mappings of each source table. Their keys match the dataclass fields."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return {
        table: [
            TableMapping(
                **{
                    **spec,
                    "attach": [RelationJoin(**join) for join in spec.get("attach", [])],
                }
            )
            for spec in specs
        ]
        for table, specs in config.items()
    }


def build_warehouse_from_relations(
    spark: SparkSession,
    load_relation: RelationLoader,
    mapping: SiteMapping,
    output_path: str,
) -> Warehouse:
    """Write each mapped table to ``<output_path>/<table>``, replacing any existing one, and return the warehouse.

    A table is the union of its table mappings, with unmapped columns set to null. The entire site mapping is validated
    against the relations before anything is written.
    """
    raise_on_errors(
        [f"{table} is not a source table" for table in mapping if table not in SCHEMAS]
    )
    mapped_columns = (
        (table, name)
        for table, specs in mapping.items()
        for spec in specs
        for name in spec.filled
    )
    raise_on_errors(
        [
            f"{table} has no column {name}"
            for table, name in mapped_columns
            if name not in SCHEMAS[table].names
        ]
    )
    tables = {
        table: reduce(
            DataFrame.union,
            (_apply_table_mapping(load_relation, table, spec) for spec in specs),
        )
        for table, specs in mapping.items()
    }
    for table, df in tables.items():
        SourceTable(spark, f"{output_path}/{table}", table).store(
            _offset_master_ids(df)
        )
    return open_folded(spark, output_path)


def open_folded(spark: SparkSession, folder: str) -> Warehouse:
    """Open the denormalized tables stored in ``<folder>/<table>`` as a warehouse."""
    return Warehouse.from_store(spark, folder)


def _apply_table_mapping(
    load_relation: RelationLoader, table: str, spec: TableMapping
) -> DataFrame:
    join_keys = {f"_key_{name}": name for join in spec.attach for name in join.on}
    df = load_relation(spec.relation).select(
        *_build_sql_columns({**spec.columns, **join_keys})
    )
    for join in spec.attach:
        join_keys = {
            f"_key_{left_key}": right_key for left_key, right_key in join.on.items()
        }
        right_df = load_relation(join.relation).select(
            *_build_sql_columns({**join.columns, **join_keys})
        )
        if join.into:
            element = struct(
                *(
                    col(name)
                    for name in SCHEMAS[table][join.into].dataType.elementType.names
                )
            )
            arrays_df = right_df.groupBy(*join_keys).agg(
                sort_array(collect_list(element)).alias(join.into)
            )
            df = join_summary(df, arrays_df, list(join_keys), "left")
        else:
            df = df.join(right_df, list(join_keys), "left")
    return df.select(
        *(
            (col(field.name) if field.name in spec.filled else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in SCHEMAS[table]
        )
    )


def _build_sql_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(expression).alias(name) for name, expression in expressions.items()]


def _offset_master_ids(df: DataFrame) -> DataFrame:
    def offset_id(name: str, kind: Column) -> Column:
        kind_index = array_position(lit(list(MASTER_KINDS)), kind) - 1
        is_valid = col(name).isNull() | (
            col(name).between(0, IDS_PER_KIND - 1) & (kind_index >= 0)
        )
        error = raise_error(
            f"{name} must be a number of up to 15 digits, of a known kind of master record"
        )
        return when(is_valid, col(name) + kind_index * IDS_PER_KIND).otherwise(error)

    kinds = {
        "record_id": col("kind"),
        **{name: lit(kind) for name, kind in _KIND_BY_COLUMN.items()},
    }
    return df.withColumns(
        {name: offset_id(name, kinds[name]) for name in df.columns if name in kinds}
    )
