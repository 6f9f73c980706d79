"""Helpers for creating sessions with custom size limits and inspecting executed plans and their metrics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from carequeue.session import ConfigThreshold


def create_session_with_limits(
    spark: SparkSession, limits: Mapping[ConfigThreshold, int]
) -> SparkSession:
    """Create a session with the given limits, automatic broadcast joins disabled and untruncated plan strings."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    for limit, value in limits.items():
        session.conf.set(limit.key, value)
    return session


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(df: DataFrame, name_prefix: str) -> list[JavaObject]:
    """Return the executed plan nodes whose name starts with ``name_prefix``. Collect ``df`` before calling this."""

    def walk(node: JavaObject) -> Iterator[JavaObject]:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return [
        node
        for node in walk(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(name_prefix)
    ]


def get_plan_metrics(df: DataFrame, name_prefix: str, metric: str) -> list[int]:
    """Return the value of ``metric`` for each node matched by ``find_plan_nodes``."""
    return [
        node.metrics().apply(metric).value()
        for node in find_plan_nodes(df, name_prefix)
    ]
