"""Look up providers, sites, procedures, diagnoses and insurers in a master file of any size.

When the file is too large to broadcast, one or two kinds of record are usually the cause. Departments and payors remain
few and have the most skewed keys, so a shuffle join is the worst option for them. Each lookup is therefore pruned to
the columns it needs and, if the referencing rows are known in advance, to the ids they use in its role. The result is
measured and broadcast if it fits. Lookups never filter by record kind, since an id may reference any kind.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from carequeue.functions.columns import ColumnOrName, alias_columns, null_as_zero
from carequeue.operators.joins import fits_broadcast, get_distinct_keys
from carequeue.operators.summaries import explode_rows
from carequeue.session import MAX_BROADCAST_BYTES
from carequeue.sources.scratch import materialize

# The foreign key columns through which the jobs' rows reference master records.
ROLES = (
    "cur_prim_loc_id",
    "referral_prov_id",
    "department_id",
    "refd_to_loc_pos_id",
    "procedure_id",
    "authrzing_prov_id",
    "authrzing_dept_id",
    "pat_loc_id",
    "encounter_department_id",
    "dx_id",
    "payor_id",
    "benefit_plan_id",
)
# Maps a department role to the role used for the follow-up lookup of that department's location.
LOCATION_ROLES = {
    "pat_loc_id": "ordering_location_id",
    "encounter_department_id": "encounter_location_id",
}

_BYTES_PER_FIELD = 8


class MasterFile:
    """All master records, plus materialized subsets of the records referenced in some roles."""

    def __init__(
        self,
        records_df: DataFrame,
        records_by_role: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._records = records_df
        self._in_use = records_by_role or {}
        self._measured: list[tuple[DataFrame, bool]] = []

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self._records)

    def serving(self, *dfs: DataFrame) -> MasterFile:
        """Return the master file pruned to the records that ``dfs`` reference in each of their ``ROLES``.

        A file small enough to broadcast is returned unchanged. Each DataFrame is scanned once for all its roles, and
        only the distinct ids are shuffled.
        """
        if self.is_small:
            return self
        roles_per_df = [[role for role in ROLES if role in df.columns] for df in dfs]
        row_specs = [
            [{"role": lit(role), "record_id": role} for role in roles]
            for roles in roles_per_df
        ]
        ids_df = reduce(
            DataFrame.union,
            (df.select(explode_rows(*specs)) for df, specs in zip(dfs, row_specs)),
        )
        records_by_role = self._records_of(
            ids_df, {role for roles in roles_per_df for role in roles}
        )

        department_dfs = {
            role: records_by_role[department_role]
            for department_role, role in LOCATION_ROLES.items()
            if department_role in records_by_role
        }
        if department_dfs:
            location_id_dfs = (
                df.select(*alias_columns(role=lit(role), record_id="rev_loc_id"))
                for role, df in department_dfs.items()
            )
            records_by_role |= self._records_of(
                reduce(DataFrame.union, location_id_dfs), set(department_dfs)
            )
        return MasterFile(self._records, records_by_role)

    def lookup(
        self, role: str, columns: Mapping[str, ColumnOrName]
    ) -> tuple[DataFrame, bool]:
        """Return a lookup table of ``columns`` keyed by ``role``, and whether it is small enough to broadcast."""
        records_df = self._in_use.get(role, self._records)
        lookup_df = records_df.select(*alias_columns(**{role: "record_id"}, **columns))
        if self.is_small or fits_broadcast(records_df):
            return lookup_df, True
        # A record whose requested columns are all null gives the same join result as a missing one.
        lookup_df = lookup_df.dropna(how="all", subset=list(columns))
        return lookup_df, self._fits(lookup_df)

    def _records_of(self, ids_df: DataFrame, roles: set[str]) -> dict[str, DataFrame]:
        referenced_df = materialize(
            self._records.join(
                get_distinct_keys(ids_df, "role", "record_id"), "record_id"
            ),
            "records-in-use",
        )
        return {role: referenced_df.filter(col("role") == role) for role in roles}

    def _fits(self, lookup_df: DataFrame) -> bool:
        if (max_bytes := MAX_BROADCAST_BYTES.of(lookup_df.sparkSession)) <= 0:
            return False
        for measured_df, can_broadcast in self._measured:
            if measured_df.sameSemantics(lookup_df):
                return can_broadcast
        string_columns = (col(name).cast("string") for name in lookup_df.columns)
        row_bytes = sum(
            _BYTES_PER_FIELD + null_as_zero(octet_length(column))
            for column in string_columns
        )
        can_broadcast = (
            lookup_df.agg(null_as_zero(F.sum(row_bytes))).first()[0] <= max_bytes
        )
        self._measured.append((lookup_df, can_broadcast))
        return can_broadcast
