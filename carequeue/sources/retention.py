"""Report every copy of patient data in a store, so that its owner can apply a retention policy.

The report reconciles the version records with the contents of storage, regardless of which process wrote them. It is
read-only, and uses only file listings and version records, never row data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carequeue.sources.folders import Folder, VersionLog
from carequeue.sources.stages import STAGES_FOLDER
from carequeue.sources.tables import Record, create_small_df

_REPORT_SCHEMA = "stage string, run_date date, state string, row_count bigint, superseded_by date, path string"
# Name patterns for a stored table's data folders, their contents and its version files.
_DATA_FOLDER_PATTERN = re.compile("rows-[0-9a-f]{32}")
_DATA_ENTRY_PATTERN = re.compile(r"part-\d+-.*\.parquet|\w+=.*|_SUCCESS")
_VERSION_FILE_PATTERN = re.compile(r"\d+\.json(\.[0-9a-f]{32}\.draft)?")


class _RetentionEntry(NamedTuple):
    stage: str | None = None
    run_date: date | None = None
    state: str = "unknown"
    row_count: int | None = None
    superseded_by: date | None = None
    path: str = ""


def retention_report(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per data ``path`` in a folder of stages or in a staged extract's folder.

    Committed versions include their ``stage``, ``run_date`` and ``row_count``. Their ``state`` is ``current`` if the
    stage resolves to that version, ``missing`` if it does but the data is gone, and ``superseded`` otherwise, with
    ``superseded_by`` set to the run date of the next committed version, if any. Data folders that no version record
    references are ``unfinished``, including writes still in progress. Anything else is ``unknown``. Versions that have
    been cleaned up are omitted.
    """
    folder = Folder(spark, store_path)
    if not folder.exists(""):
        raise FileNotFoundError(f"there is no store at {store_path}")
    return create_small_df(spark, _REPORT_SCHEMA, _scan_store(spark, folder))


def _scan_store(spark: SparkSession, store: Folder) -> Iterator[_RetentionEntry]:
    subfolders = store.subfolders()
    for name in store.names():
        child_folders = store.subfolders(name) if name in subfolders else []
        if VersionLog.SUBFOLDER in child_folders or any(
            map(_DATA_FOLDER_PATTERN.fullmatch, child_folders)
        ):
            yield from _scan_stage(name, Folder(spark, store / name))
        elif name == STAGES_FOLDER and name in subfolders:
            yield from _scan_store(spark, Folder(spark, store / name))
        else:
            yield _RetentionEntry(path=store / name)


def _scan_stage(stage: str, folder: Folder) -> Iterator[_RetentionEntry]:
    # Read the log before listing the folder, so a version committed in between shows as unfinished, never as missing.
    records = VersionLog(folder).history()
    unmatched_names = set(folder.names()) - {VersionLog.SUBFOLDER}
    committed_records = [
        record for record in records if "notes" in record and record["schema"]
    ]
    path_references = (
        (path, index)
        for index, record in enumerate(committed_records)
        for path in record["parts"].values()
    )
    last_index_by_folder = {
        path.partition("/")[0]: index for path, index in path_references
    }

    def find_unknown_entries(
        subfolder: str, expected_pattern: re.Pattern
    ) -> Iterator[_RetentionEntry]:
        names = (
            name
            for name in folder.names(subfolder)
            if not expected_pattern.fullmatch(name)
        )
        return (_RetentionEntry(path=folder / f"{subfolder}/{name}") for name in names)

    for name, index in last_index_by_folder.items():
        record, exists = committed_records[index], name in unmatched_names
        entry = _RetentionEntry(
            stage,
            _parse_run_date(record),
            row_count=record.get("row_count"),
            path=folder / name,
        )
        if record is records[-1]:
            yield entry._replace(state="current" if exists else "missing")
        elif exists:
            yield entry._replace(
                state="superseded",
                superseded_by=next(
                    map(_parse_run_date, committed_records[index + 1 :]), None
                ),
            )
        unmatched_names.discard(name)
        yield from find_unknown_entries(name, _DATA_ENTRY_PATTERN)
    for name in sorted(unmatched_names):
        entry = _RetentionEntry(path=folder / name)
        yield (
            entry._replace(stage=stage, state="unfinished")
            if _DATA_FOLDER_PATTERN.fullmatch(name)
            else entry
        )
    yield from find_unknown_entries(VersionLog.SUBFOLDER, _VERSION_FILE_PATTERN)


def _parse_run_date(record: Record) -> date | None:
    iso_date = record["notes"].get("run_date")
    return date.fromisoformat(iso_date) if iso_date else None
