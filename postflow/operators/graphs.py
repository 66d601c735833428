"""Graph algorithms implemented with joins and aggregations.

A node's neighbours are never collected into a single row or task. Each iteration is checkpointed to
shared storage, so losing an executor recomputes at most part of one iteration.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    some,
    struct,
    when,
    zeroifnull,
)

from postflow.operators.joins import Salting, salted_join
from postflow.workspace import (
    IterationState,
    MaterializedFrame,
    cached,
    materialize,
    materialize_counted,
)


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and in-degree ``n_incoming`` of each ``node``.

    ``links`` must hold distinct edges from ``source`` to ``target``. Scores start uniform and sum
    to 1; a dangling node distributes its score across all nodes.

    A score is the sum of incoming contributions plus a base score shared by all nodes. The base is
    derived from the total contributions, so iterations only track nodes with incoming edges.
    """
    all_nodes = materialize_counted(nodes, "nodes")
    n_nodes = max(all_nodes.count, 1)
    edges = materialize_counted(links, "links")
    salting = Salting(edges.rows, ["source"], ["target"], edges.count)
    shares = edges.rows.groupBy("source").agg((damping / count("*")).alias("share"))

    state = IterationState(nodes.sparkSession, "page-rank")
    base_score = 1 / n_nodes
    received = edges.rows.selectExpr("target AS source", "0D AS amount").limit(0)
    with cached(
        salting.partitioned(salting.join(edges.rows, shares))
    ) as weighted_edges:
        for _ in range(iterations):
            contribution = col("share") * (zeroifnull("amount") + base_score)
            by_target = salting.join(weighted_edges, received, "left").groupBy("target")
            totals = by_target.agg(F.sum(contribution)).toDF("source", "amount")
            step = state.advance(totals, total=F.sum("amount"))
            received, base_score = (
                step.rows,
                (1 - (step.measures["total"] or 0)) / n_nodes,
            )

    in_degrees = edges.rows.groupBy("target").count().toDF("node", "n_links")
    return (
        all_nodes.rows.join(received.toDF("node", "amount"), "node", "left")
        .join(in_degrees, "node", "left")
        .select(
            "node",
            (zeroifnull("amount") + base_score).alias("score"),
            zeroifnull("n_links").alias("n_incoming"),
        )
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node ID) and the component ``size``."""
    return nodes.join(linked_components(links), "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component", "coalesce(size, 1) AS size"
    )


def linked_components(links: DataFrame) -> DataFrame:
    """Compute :func:`connected_components`, excluding isolated nodes."""
    edges = compute_component_stars(links)
    sizes = edges.rows.groupBy("lesser").agg((count("*") + 1).alias("size"))
    members = salted_join(edges.rows, sizes, ["lesser"], ["node"], n_facts=edges.count)
    with_roots = members.unionByName(sizes.withColumn("node", col("lesser")))
    return with_roots.selectExpr("node", "lesser AS component", "size")


def compute_component_stars(links: DataFrame) -> MaterializedFrame:
    """Map each non-root ``node`` to its root (``lesser``), the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The number of steps is
    logarithmic in path length, and the edge count never increases.
    """
    state = IterationState(links.sparkSession, "components")
    edges = state.advance(
        links.where("source != target").selectExpr(
            "greatest(source, target) AS node", "least(source, target) AS lesser"
        )
    )
    while not _is_star_forest(edges.rows):
        edges = state.advance(_large_star(edges))
        edges = state.advance(_small_star(edges))
    return edges


def _large_star(edges: MaterializedFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.rows.groupBy("node").agg(F.min("lesser")).toDF("lesser", "least")
    )
    joined = salted_join(
        edges.rows, min_neighbours, ["lesser"], ["node"], "left", edges.count
    )
    return joined.selectExpr("node", "coalesce(least, lesser) AS lesser").distinct()


def _small_star(edges: MaterializedFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.rows.groupBy("node").agg(F.min("lesser").alias("least"))
    joined = salted_join(
        edges.rows, min_neighbours, ["node"], ["lesser"], n_facts=edges.count
    )
    relinked = joined.selectExpr(
        "if(lesser = least, node, lesser) AS node", "least AS lesser"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lesser, false) AS (node, has_lesser)"
    )
    flags = endpoints.groupBy("node").agg(
        expr("max(has_lesser) AND count(*) > 1 AS unfinished")
    )
    return not flags.agg(some("unfinished")).first()[0]


def detect_communities(links: DataFrame) -> DataFrame:
    """Detect communities from undirected edges between ``a`` and ``b`` with an integer ``weight``.

    Returns each ``node`` with its ``strength`` (weighted degree), its ``community`` (smallest node
    ID) and the community ``size``.

    Nodes move synchronously to the neighbouring community with the highest modularity gain, as in
    the first phase of the Louvain method, until no node moves or modularity stops improving. To
    prevent oscillation, a node only moves to a community with higher total strength than its own.
    Sums are integers and ties are broken by label, so the result is independent of partitioning.
    """
    bidirectional = links.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
    )
    edges = materialize(bidirectional, "edges")
    # An assignment's modularity is computed while writing the next, so three must be kept at once.
    states = cycle(
        [IterationState(links.sparkSession, "communities") for _ in range(3)]
    )
    nodes = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    singletons = nodes.withColumn("label", col("node"))
    members = next(states).advance(singletons, total=F.sum("strength"))
    total_strength = members.measures["total"] or 1

    # Edges are stored in both directions, so joining on the neighbour and then swapping the
    # endpoints gives each edge the strength of its source node.
    salting = Salting(edges, ["neighbour"], ["node"])
    strengths = members.rows.selectExpr("node AS neighbour", "strength")
    swapped = salting.join(edges, strengths).selectExpr(
        "neighbour AS node", "node AS neighbour", "weight", "strength"
    )
    edges = materialize(swapped, "edges")

    best, best_quality = members, None
    while members.count:
        totals = members.rows.groupBy("label").agg(
            F.sum("strength").alias("label_strength")
        )
        assignments = salted_join(
            members.rows, totals, ["label"], ["node"], n_facts=members.count
        )
        neighbours = assignments.selectExpr(
            "node AS neighbour", "label", "label_strength"
        )
        moves = _select_best_labels(
            assignments, salting.join(edges, neighbours), total_strength
        )
        updated = next(states).advance(
            moves, n_moved=count_if("moved"), quality=F.sum("quality")
        )
        if best_quality is not None and updated.measures["quality"] <= best_quality:
            break
        best = members
        best_quality = updated.measures["quality"]
        members = updated
        if not updated.measures["n_moved"]:
            break

    communities = best.rows.groupBy("label").agg(
        F.min("node").alias("community"), count("*").alias("size")
    )
    with_communities = salted_join(
        best.rows, communities, ["label"], ["node"], n_facts=best.count
    )
    return with_communities.select("node", "strength", "community", "size")


def _select_best_labels(
    assignments: DataFrame, neighbour_labels: DataFrame, total_strength: int
) -> DataFrame:
    """Select each node's next label from its current label and those of its neighbours.

    ``quality`` is the node's modularity contribution before the move, times total strength squared.
    """
    group_keys = ["node", "strength", "label", "label_strength"]
    candidates = (
        neighbour_labels.selectExpr(*group_keys, "weight", "false AS is_own")
        .union(assignments.selectExpr(*group_keys, "0", "true"))
        .groupBy(*group_keys)
        .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
    )
    strength_without_node = expr("label_strength - if(is_own, strength, 0)")
    gain = col("weight") - col("strength") * (strength_without_node / total_strength)
    community = struct("label_strength", "label").alias("community")
    best_labels = candidates.groupBy("node", "strength").agg(
        F.max(struct(gain, "is_own", community))["community"].alias("best"),
        F.max(when(col("is_own"), community)).alias("own"),
        F.max(when(col("is_own"), col("weight"))).alias("own_weight"),
    )
    quality = f"""cast(own_weight AS decimal(18, 0)) * {total_strength}
        - cast(strength AS decimal(18, 0)) * own.label_strength AS quality"""
    return best_labels.selectExpr(
        "node",
        "strength",
        "greatest(best, own).label AS label",
        "best > own AS moved",
        quality,
    )
