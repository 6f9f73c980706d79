from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carequeue import build_session
from carequeue.session import (
    MAX_BROADCAST_BYTES,
    MAX_DIRECT_JOIN_MATCHES,
    MAX_GROUP_ROWS,
    MAX_INLINE_CODES,
    BLOOM_FILTER_MIN_TABLE_BYTES,
    TILE_ROWS,
)
from carequeue.sources import folders, scratch
from tests.awkward import generate_edge_case_tables
from tests.building import write_source_tables


@dataclass
class FolderStats:
    """Scratch folder counts: total created (``made``), peak under ``shared`` (``most``) and remaining (``left``)."""

    shared: Path
    made: int = 0
    most: int = 0

    @property
    def left(self) -> int:
        return len(list(self.shared.iterdir()))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session with thresholds low enough that small tables use the plans meant for large, skewed data."""
    session = spark.newSession()
    limits = {
        MAX_BROADCAST_BYTES: 0,
        MAX_INLINE_CODES: 0,
        MAX_GROUP_ROWS: 12,
        MAX_DIRECT_JOIN_MATCHES: 4,
        TILE_ROWS: 2,
    }
    limits[BLOOM_FILTER_MIN_TABLE_BYTES] = 0
    for limit, value in limits.items():
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session", params=["spark", "cramped"])
def either(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_new_process(monkeypatch) -> Callable[[], None]:
    """Return a callable that simulates a process restart by resetting the registry of created folders."""
    return lambda: monkeypatch.setattr(folders, "_made_by_process", defaultdict(set))


@pytest.fixture(scope="module")
def pool() -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool to run small jobs concurrently, since their runtime is dominated by query planning."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def scratch_folders(monkeypatch, tmp_path_factory) -> FolderStats:
    """Redirect scratch folders to an isolated shared folder and track their counts."""
    stats = FolderStats(tmp_path_factory.mktemp("shared"))
    make_subfolder = folders.Folder.make_subfolder

    def make_tracked_subfolder(*args, **kwargs) -> str:
        name = make_subfolder(*args, **kwargs)
        stats.made, stats.most = stats.made + 1, max(stats.most, stats.left)
        return name

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(stats.shared))
    monkeypatch.setattr(folders.Folder, "make_subfolder", make_tracked_subfolder)
    return stats
