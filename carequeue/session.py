"""Default Spark configuration for the jobs, and the size thresholds that select their execution plans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow and compress well within a key, so partitions are skewed well below Spark's default thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2.0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

STREAM_DEFAULTS = {
    **RUNTIME_DEFAULTS,
    # Data can arrive arbitrarily late, so streaming state is never evicted. Keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # The worklist job alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigThreshold:
    """A size threshold that can be overridden through Spark config. It affects the execution plan, never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size of a table to broadcast.
MAX_BROADCAST_BYTES = ConfigThreshold(
    "spark.carequeue.broadcastBytes", 32 * 1024 * 1024
)
# On-disk size above which a table is pre-filtered with a Bloom filter of the join keys before the shuffle.
BLOOM_FILTER_MIN_TABLE_BYTES = ConfigThreshold(
    "spark.carequeue.sievedTableBytes", 256 * 1024 * 1024
)
# Maximum size of the broadcast Bloom filter. It supports up to 8/3 keys per byte.
BLOOM_FILTER_MAX_BYTES = ConfigThreshold("spark.carequeue.sieveBytes", 64 * 1024 * 1024)
# Maximum row count of a code table whose names are inlined in the plan as literals.
MAX_INLINE_CODES = ConfigThreshold("spark.carequeue.inlineCodes", 5_000)
# Approximate maximum row count of a group that is sorted in a single task.
MAX_GROUP_ROWS = ConfigThreshold("spark.carequeue.groupRows", 100_000)
# Maximum number of candidate matches that a row is compared with directly. Larger groups use an index.
MAX_DIRECT_JOIN_MATCHES = ConfigThreshold("spark.carequeue.directPartners", 64)
# Approximate maximum number of rows per key, from each side, that a single task joins.
TILE_ROWS = ConfigThreshold("spark.carequeue.tileRows", 512)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> None:
    """Apply config defaults to the session without overriding keys that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("carequeue").config(
        map={**STARTUP_DEFAULTS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark
