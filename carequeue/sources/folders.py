"""Folder operations on any file system that Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Names of the subfolders created by this process, keyed by parent path.
_made_by_process: dict[str, set[str]] = defaultdict(set)


class Folder:
    """A folder for Spark data and small JSON records. It only deletes subfolders created by the current process."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(self / name))
        )

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of the directories in a subfolder, which must exist."""
        statuses = self._files.listStatus(self._hadoop_path(self / name))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def state(self, name: str) -> tuple[int, int, int] | None:
        """Return the size in bytes, file count and modification time of a file or subfolder, or None if missing."""
        if not self.exists(name):
            return None
        path = self._hadoop_path(self / name)
        summary = self._files.getContentSummary(path)
        return (
            summary.getLength(),
            summary.getFileCount(),
            self._files.getFileStatus(path).getModificationTime(),
        )

    def read_json(self, name: str) -> Any:
        with closing(self._files.open(self._hadoop_path(self / name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        if self.exists(name) or not self._files.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def make_subfolder(self, label: str, until_exit: bool = False) -> str:
        """Create an empty subfolder with a unique name and return that name."""
        name = f"{label}-{uuid4().hex}"
        path = self._hadoop_path(self / name)
        self._files.mkdirs(path)
        self._made.add(name)
        _made_by_process[self.path].add(name)
        if until_exit:
            self._files.deleteOnExit(path)
        return name

    def remove_own(
        self, keep: frozenset[str] = frozenset(), of_any_object: bool = False
    ) -> None:
        """Delete the subfolders that this instance created with ``make_subfolder``, except those in ``keep``.

        With ``of_any_object``, also delete those that other instances in this process created in the same folder.
        """
        for name in (
            _made_by_process[self.path] if of_any_object else self._made
        ) - keep:
            self.remove_subfolder(name)
        self._made &= keep

    def remove_subfolder(self, name: str) -> None:
        """Delete a subfolder if this process created it; otherwise do nothing."""
        if name in _made_by_process[self.path] or name in self._made:
            path = self._hadoop_path(self / name)
            self._files.delete(path, True)
            self._files.cancelDeleteOnExit(path)
            _made_by_process[self.path].discard(name)
            self._made.discard(name)


class VersionLog:
    """A log of numbered records, of which the latest is current. If two writers publish one version, the second fails."""

    SUBFOLDER = "_versions"

    def __init__(self, folder: Folder, **blank: Any) -> None:
        self._folder = folder
        file_stems = (
            name.removesuffix(".json")
            for name in folder.names(self.SUBFOLDER)
            if name.endswith(".json")
        )
        version = max(map(int, filter(str.isdecimal, file_stems)), default=0)
        self._record = (
            folder.read_json(self._name(version))
            if version
            else {"version": 0, **blank}
        )

    def latest(self) -> dict[str, Any]:
        while self._folder.exists(next_name := self._name(self._record["version"] + 1)):
            self._record = self._folder.read_json(next_name)
        return self._record

    def history(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        return [
            self._folder.read_json(self._name(index + 1))
            for index in range(self.latest()["version"])
        ]

    def publish(self, previous_record: dict[str, Any], /, **content: Any) -> None:
        version = previous_record["version"] + 1
        self._folder.write_json(self._name(version), {"version": version, **content})

    def _name(self, version: int) -> str:
        return f"{self.SUBFOLDER}/{version:010d}.json"
