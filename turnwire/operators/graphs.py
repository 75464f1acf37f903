"""Connected components and PageRank on undirected graphs, implemented with joins and aggregations."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join, stage
from turnwire.operators.ordering import MAX_ROWS_PER_TASK

_STEPS_PER_CHECK = 8
_MAX_CHECKS = 100


def connected_components(
    edges: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has a ``neighbour`` other than itself with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the minimum hash
    among itself and its neighbours. The graph shrinks by a constant factor per iteration, regardless of its diameter.
    Once at most ``task_rows`` edges remain, a single task finishes with union-find, as overhead would dominate further
    iterations.
    """
    edges = _normalize_links(
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
    )
    mappings = []
    while edges.count() > task_rows:
        node_key, neighbour_key = (
            f"(xxhash64({len(mappings)}, {endpoint}) AS draw, {endpoint} AS name)"
            for endpoint in ("node", "neighbour")
        )
        mapping = stage(
            edges.groupBy("node").agg(
                F.expr(f"min(least({node_key}, {neighbour_key})).name AS component")
            )
        )
        mappings.append(mapping)
        # Relabel both endpoints: each iteration relabels one and swaps the two.
        for _ in range(2):
            edges = edges.join(mapping, "node").selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
        edges = _normalize_links(edges)

    components = edges.coalesce(1).mapInArrow(
        _union_find, edges.toDF("node", "component").schema
    )
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "merged_into")
        components = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "nvl(merged_into, component) component"
        )
    return components


def _normalize_links(edges: DataFrame) -> DataFrame:
    return stage(edges.filter("node != neighbour").distinct())


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: object) -> object:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for node, neighbour in zip(
            batch["node"].to_pylist(), batch["neighbour"].to_pylist()
        ):
            # Use the minimum node as the root so that labels are deterministic across task retries and row orders.
            min_root, max_root = sorted((find_root(node), find_root(neighbour)))
            parents[max_root] = min_root
    if parents:
        columns = {"node": list(parents), "component": list(map(find_root, parents))}
        yield pa.record_batch(
            {
                name: pa.array(values, batch["node"].type)
                for name, values in columns.items()
            }
        )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute weighted PageRank from distinct ``node``, ``neighbour``, ``weight`` edges, each given in one direction.

    Returns each node's ``neighbours``, ``strength`` and ``centrality`` once every node's relative residual is within
    ``tolerance``. An undirected graph has a real spectrum, which allows Chebyshev acceleration (Golub and Varga, 1961):
    at the default damping, each iteration scales the error by 0.56 rather than 0.85 and still needs only one shuffle.
    If any node has more than ``task_rows`` neighbours, a second shuffle distributes its edges across tasks.
    """
    directed_edges = stage(
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)", "weight"
        )
    )
    nodes = stage(
        directed_edges.groupBy("node").agg(
            F.expr("count(*) AS neighbours"), F.expr("sum(weight) AS strength")
        )
    )
    # Zero-weight self-loops carry each node's last two ranks through the single aggregation in each iteration.
    transitions = stage(
        directed_edges.join(nodes, "node")
        .selectExpr("node", "neighbour", "weight / strength AS share")
        .union(nodes.selectExpr("node", "node", "0D"))
    )
    node_count, has_hub = nodes.selectExpr(
        "count(*)", f"any(neighbours > {task_rows})"
    ).first()
    # Ranks are scaled to a mean of 1 while iterating and normalised at the end.
    ranks = nodes.selectExpr("node", "1D AS rank", "1D AS earlier")
    factors = _chebyshev_factors(damping)
    for _ in range(_MAX_CHECKS):
        for factor in islice(factors, _STEPS_PER_CHECK):
            source_ranks = ranks.hint("merge")
            contributions = (
                skew_aware_join(transitions, source_ranks, ["node"])
                if has_hub
                else transitions.join(source_ranks, "node")
            )
            ranks = _page_rank_step(contributions, damping, factor)
        ranks = stage(ranks)
        if ranks.filter(f"abs(residual) > {tolerance} * earlier").isEmpty():
            centrality = ranks.selectExpr(
                "node", f"earlier / {max(node_count, 1)} AS centrality"
            )
            return nodes.join(centrality, "node")
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")


def _chebyshev_factors(damping: float) -> Iterator[float]:
    """Yield each iteration's Chebyshev weight, rounded so that values soon repeat and Spark can reuse generated code."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield round(factor, 3)


def _page_rank_step(
    contributions: DataFrame, damping: float, factor: float
) -> DataFrame:
    """Run one iteration, returning the next ``rank``, the current rank as ``earlier``, and the latter's ``residual``."""
    return (
        contributions.groupBy("neighbour")
        .agg(
            F.expr(f"1 - {damping}D + {damping}D * sum(share * rank) AS plain_step"),
            F.expr("max(rank) FILTER (WHERE node = neighbour) AS present"),
            F.expr("max(earlier) FILTER (WHERE node = neighbour) AS past"),
        )
        .selectExpr(
            "neighbour AS node",
            f"past + {factor}D * (plain_step - past) AS rank",
            "present AS earlier",
            "plain_step - present AS residual",
        )
    )
