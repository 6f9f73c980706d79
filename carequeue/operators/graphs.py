"""Graph algorithms implemented as iterative joins. Each iteration is checkpointed to shared storage, which truncates
the lineage and limits recomputation after executor loss to one iteration. Checkpoints are freed once no longer needed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.operators.joins import join_summary
from carequeue.operators.summaries import explode_rows
from carequeue.sources.scratch import (
    ScratchScope,
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Pointer jumping doubles the path length on each iteration, so this many iterations resolve any acyclic chain.
_MAX_POINTER_JUMPS = 48
# With a fixed ranking, a star graph of any size contracts to a single node in two iterations.
_STEPS_PER_RANKING = 2


def edges_by_shared_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Build edges ``a``, ``b`` that connect all nodes sharing a non-null key by linking each to the smallest node."""
    df = df.filter(col(key).isNotNull())
    hubs = (
        df.groupBy(key)
        .agg(*alias_columns(a=F.min(node_col), _greatest=F.max(node_col)))
        .filter(col("a") < col("_greatest"))
    )
    return join_summary(df, hubs, [key]).select("a", col(node_col).alias("b"))


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in the edges ``a``, ``b`` to the representative node of its ``component``.

    Each iteration merges every node into the lowest-ranked node among itself and its neighbors. The first ranking is by
    ID, which quickly resolves the typical small clusters. Later rankings are by hash, which contracts any graph,
    including long paths, by a constant factor on average (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The number of iterations is therefore logarithmic, and each is cheaper than the last.
    """
    mappings: list[DataFrame] = []
    with ScratchScope() as scope:
        for iteration in count():
            edges = edges.filter(col("a") != col("b")).select(
                *alias_columns(a=least("a", "b"), b=greatest("a", "b"))
            )
            edges, metrics = materialize_with_metrics(
                edges.distinct(), "edges", edges=F.count("*")
            )
            scope.keep_only(edges, *mappings)
            if not metrics["edges"]:
                break
            mapping = materialize(
                _get_merge_targets(edges, iteration // _STEPS_PER_RANKING), "merges"
            )
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                edges = (
                    edges.join(mapping.toDF(endpoint, "_into"), endpoint)
                    .withColumn(endpoint, col("_into"))
                    .drop("_into")
                )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "_final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("_final", "component").alias("component")
        )
    return materialize(components, "components")


def _get_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    lower_ranked = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        *alias_columns(node=explode(array("a", "b")), _lower=lower_ranked)
    )
    return endpoints.groupBy("node").agg(
        min_by("_lower", rank("_lower")).alias("component")
    )


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add each row's ``component``. An isolated node is its own component."""
    labeled = df.join(components.toDF(node_col, "component"), node_col, "left")
    return labeled.withColumn("component", coalesce("component", node_col))


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return the ``root`` ancestor and ``depth`` of each ``node``, given one ``parent`` per node."""
    paths = parent_links.select(
        "node",
        *alias_columns(root="parent", depth=lit(1).cast("long"), settled=lit(False)),
    )
    with ScratchScope() as scope:
        for _ in range(_MAX_POINTER_JUMPS):
            paths, metrics = materialize_with_metrics(
                _apply_pointer_jump(paths), "paths", unsettled=count_if(~col("settled"))
            )
            scope.keep_only(paths)
            if not metrics["unsettled"]:
                return paths.drop("settled")
        raise ValueError("the parent links contain a loop")


def _apply_pointer_jump(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.select(
        *alias_columns(root="node", _root="root", _depth="depth", _settled="settled")
    )
    extended = (
        paths.filter(~col("settled"))
        .join(ancestor_paths, "root", "left")
        .select(
            "node",
            coalesce("_root", "root").alias("root"),
            (col("depth") + null_as_zero("_depth")).alias("depth"),
            coalesce("_settled", lit(True)).alias("settled"),
        )
    )
    return paths.filter("settled").unionByName(extended)


@frees_scratch
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` and its total ``sent`` and ``received`` edge weight.

    ``edges`` has the columns ``source``, ``target`` and ``weight``. Scores sum to 1, and the scores of sink nodes are
    redistributed uniformly. Iteration stops once no score changes by more than ``tolerance`` times the per-node
    teleport probability, which bounds each score's relative error by ``tolerance``.
    """
    edges = materialize(edges, "weighted-edges")
    zero = lit(0).cast("long")
    endpoints = explode_rows(
        {"node": "source", "sent": "weight", "received": zero},
        {"node": "target", "sent": zero, "received": "weight"},
    )
    is_sink = col("sent") == 0
    nodes = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(*alias_columns(sent=F.sum("sent"), received=F.sum("received")))
    )
    nodes, metrics = materialize_with_metrics(
        nodes, "nodes", size=F.count("*"), sinks=count_if(is_sink)
    )
    num_nodes = metrics["size"]
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    scores = nodes.withColumn("score", lit(1 / num_nodes))
    sink_mass = metrics["sinks"] / num_nodes
    with ScratchScope() as scope:
        while True:
            contributions = (
                edges.join(scores.withColumnRenamed("node", "source"), "source")
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("score") * col("weight") / col("sent")).alias("_inflow"))
            )
            score = (
                1 - damping + damping * sink_mass
            ) / num_nodes + damping * null_as_zero("_inflow")
            scores, metrics = materialize_with_metrics(
                scores.join(contributions, "node", "left").select(
                    *nodes.columns, *alias_columns(score=score, _before="score")
                ),
                "scores",
                in_sinks=null_as_zero(F.sum(when(is_sink, col("score")))),
                moved=F.max(F.abs(col("score") - col("_before"))),
            )
            scope.keep_only(scores)
            if metrics["moved"] <= tolerance * (1 - damping) / num_nodes:
                return scores.drop("_before")
            sink_mass = metrics["in_sinks"]
