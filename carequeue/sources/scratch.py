"""Materialize intermediate results to the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Row, SparkSession

from carequeue.functions.columns import alias_columns
from carequeue.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Parameters = ParamSpec("Parameters")

_folders: dict[str, Folder] = {}
_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch scope", default=None
)


class ScratchScope:
    """Context manager that tracks the results written by ``materialize``, so they can be deleted after use.

    A scope only tracks directories created by its own thread while it is open. On exit, any remaining directories are
    transferred to the enclosing scope, if there is one. If the block raises, they are all deleted.
    """

    def __enter__(self) -> ScratchScope:
        self._held: dict[str, Folder] = {}
        self._entry = _current_scope.set(self)
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        _current_scope.reset(self._entry)
        if exc_type:
            self.keep_only()
        elif parent_scope := _current_scope.get():
            parent_scope._held |= self._held

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete the tracked results that none of ``dfs`` scans. Reads through subqueries or caches aren't detected."""
        scanned_dirs = {
            name
            for df in dfs
            for file in df.inputFiles()
            for name in file.split("/")[:-1]
        }
        for name in self._held.keys() - scanned_dirs:
            self._held.pop(name).remove_subfolder(name)


def frees_scratch(
    step: Callable[Parameters, DataFrame],
) -> Callable[Parameters, DataFrame]:
    """Decorate a function to delete its intermediate results, except those that the returned DataFrame reads."""

    @wraps(step)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> DataFrame:
        with ScratchScope() as scope:
            result = step(*args, **kwargs)
            scope.keep_only(result)
        return result

    return wrapper


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carequeue-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that lasts until the application exits or ``release_scratch`` is called."""
    folder, name = _make_folder(spark, label)
    return folder / name


def _make_folder(spark: SparkSession, label: str) -> tuple[Folder, str]:
    path = shared_folder(spark)
    folder = _folders.get(path) or _folders.setdefault(path, Folder(spark, path))
    return folder, folder.make_subfolder(f"carequeue-{label}", until_exit=True)


def release_scratch() -> None:
    """Delete this process's scratch directories. Call only when no DataFrame that reads them is still needed."""
    for folder in _folders.values():
        folder.remove_own()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and giving Spark accurate size stats."""
    spark = rows.sparkSession
    folder, name = _make_folder(spark, label)
    if scope := _current_scope.get():
        scope._held[name] = folder
    path = folder / f"{name}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and return it with aggregate metrics that callers use to choose the next step."""
    materialized_df = materialize(rows, label)
    return materialized_df, materialized_df.agg(*alias_columns(**metrics)).first()
