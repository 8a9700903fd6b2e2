"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step, every node merges into the node with the lowest hash among itself and its neighbours.
This shrinks any graph by a constant factor on average, so even a long chain converges in a
logarithmic number of steps, each cheaper than the last.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import explode_rows, alias_columns
from gapscope.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, join_many_to_one
from gapscope.sources.scratch import materialize_to_parquet


@dataclass(frozen=True)
class _ContractionStep:
    """One step's ``node`` to ``component`` mapping and its input graph's directed edge count."""

    merges: DataFrame
    arc_count: int


def connected_components(
    edges: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Label each ``node`` in the undirected edges (``a``, ``b``) with its ``component``.

    The label is the ID of one of the component's nodes. Self-loops are ignored, so a node with no
    other edges is omitted.
    """
    steps: list[_ContractionStep] = []
    arcs = _build_symmetric_edges(edges)
    while arc_count := arcs.count():
        steps.append(
            _ContractionStep(_select_merge_targets(arcs, len(steps)), arc_count)
        )
        hot_nodes = (
            find_hot_keys(arcs, "node", hot_key_min_rows)
            if arc_count >= hot_key_min_rows
            else []
        )
        arcs = _build_symmetric_edges(
            _contract_edges(arcs, steps[-1].merges, hot_nodes)
        )
    return (
        _resolve_component_labels(steps, hot_key_min_rows)
        if steps
        else arcs.toDF("node", "component")
    )


def _build_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, materialized to truncate lineage each step."""
    both_directions = explode_rows(
        alias_columns(node=F.col(src), neighbour=F.col(dst))
        for src, dst in ("ab", "ba")
    )
    return materialize_to_parquet(
        edges.filter(F.col("a") != F.col("b")).select(both_directions).distinct(),
        "arcs",
    )


def _select_merge_targets(arcs: DataFrame, step_index: int) -> DataFrame:
    """Select each node's merge target for this step.

    The first step uses a constant instead of a hash, so the smallest ID is chosen. The typical
    input is star graphs centred on their smallest ID, which this collapses in a single step,
    whereas random ordering would only halve them.
    """
    candidates = [
        F.struct(
            *alias_columns(
                lot=F.xxhash64(F.lit(step_index), endpoint) if step_index else 0,
                id=F.col(endpoint),
            )
        )
        for endpoint in ("node", "neighbour")
    ]
    merge_target = F.min(F.least(*candidates))["id"]
    return materialize_to_parquet(
        arcs.groupBy("node").agg(merge_target.alias("component")), "merges"
    )


def _contract_edges(arcs: DataFrame, merges: DataFrame, hot_nodes: list) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    canonical_edges = arcs.filter(F.col("node") < F.col("neighbour"))
    source_mapped = join_many_to_one(
        canonical_edges, merges, "node", "inner", hot_nodes
    ).select(F.col("component").alias("a"), F.col("neighbour").alias("node"))
    contracted = join_many_to_one(source_mapped, merges, "node", "inner", hot_nodes)
    return contracted.select("a", F.col("component").alias("b"))


def _resolve_component_labels(
    steps: list[_ContractionStep], hot_key_min_rows: int
) -> DataFrame:
    """Propagate final component labels from the last (smallest) step back to the first."""
    labels = steps[-1].merges
    for step in reversed(steps[:-1]):
        hot_keys = []
        if step.arc_count >= hot_key_min_rows:
            hot_keys = find_hot_keys(step.merges, "component", hot_key_min_rows)
        if hot_keys:
            # Materialize the labels because the skew join reads them twice.
            labels = materialize_to_parquet(labels, "labels")
        final_labels = labels.toDF("component", "final")
        labels = join_many_to_one(
            step.merges, final_labels, "component", "left", hot_keys
        ).select("node", F.coalesce("final", "component").alias("component"))
    return materialize_to_parquet(labels, "labels")
