"""Graph algorithms implemented as iterative joins.

There is no depth limit, and long chains and deep trees converge in few iterations.

Each iteration is materialized to shared scratch storage, so losing an executor costs at most one
iteration. Intermediate results are deleted once the final result is materialized.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from erario.operators.frames import union_all
from erario.operators.joins import join_on
from erario.operators.ranking import keep_first
from erario.workspace import materialize_with_cleanup, spool

# Compact intermediate results into one table at this count, to keep the query plan small in long searches.
_MAX_OPEN_TABLES = 8
# Iterations before contraction starts. Most searches finish by then, and contracting costs several plain iterations.
PLAIN_STEPS = 16


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame, *kept: str) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *kept)


def _rank(node_col: str, step: int) -> Column:
    """Return a pseudo-random sort key for nodes. It is hash-based, so task retries are deterministic."""
    return struct(
        xxhash64(node_col, lit(step)).alias("lot"), col(node_col).alias("node")
    )


def _relabel_nodes(rows: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = join_on(
        rows,
        leaders.selectExpr(f"node AS {node_col}", "leader AS next"),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, coalesce("next", node_col)).drop("next")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``src``-``dst`` edges with its component's ``leader``.

    Uses randomised contraction (Bögeholz et al. 2020): every node merges into the best-ranked node
    within two hops (Łącki et al. 2018), and the edges between the merged nodes are retained. Small
    components collapse in one iteration, and a chain shrinks to a third of its length per iteration.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_components(edges)
    )


def _contract_components(edges: DataFrame) -> DataFrame:
    edges = spool(_simplify_edges(edges))
    leader_mappings = []
    for step in count():
        arcs = _symmetrize_edges(edges)
        min_ranks = arcs.groupBy("dst").agg(
            least(F.min(_rank("src", step)), _rank("dst", step)).alias("best")
        )
        two_hop_ranks = join_on(arcs, min_ranks, "dst").groupBy(
            col("src").alias("node")
        )
        leaders = spool(two_hop_ranks.agg(F.min("best")["node"].alias("leader")))
        leader_mappings.append(leaders)
        edges = spool(
            _simplify_edges(
                _relabel_nodes(_relabel_nodes(edges, "src", leaders), "dst", leaders)
            )
        )
        if edges.isEmpty():
            break

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _relabel_nodes(leaders, "leader", components)
    return components


def shortest_paths(edges: DataFrame, goals: DataFrame | None = None) -> DataFrame:
    """Return the minimum ``hops`` from each ``src`` to every other reachable ``dst`` in a directed graph.

    If ``goals`` is given, only paths to the nodes in its ``dst`` column are computed. The search runs
    backwards from the goals, so the work scales with the output and a hub's successors are never
    cross-joined with its predecessors.
    """

    def search() -> DataFrame:
        arcs = spool(_deduplicate_arcs(edges.withColumn("length", lit(1))))
        targets = arcs.select("dst").distinct()
        targets = (
            targets
            if goals is None
            else join_on(targets, goals.select("dst").distinct(), "dst", "left_semi")
        )
        paths = _search_paths(arcs, targets.toDF("node"), ["node", "goal"]).filter(
            "node != goal"
        )
        return paths.selectExpr("node AS src", "goal AS dst", "int(distance) AS hops")

    return materialize_with_cleanup(edges.sparkSession, search)


def nearest_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its ``distance`` for each ``node`` that can reach one of ``origins``.

    ``edges`` are undirected, with ``src``, ``dst`` and a positive ``length``; ``origins`` has the
    column ``node``. Ties are broken by the smallest origin.
    """

    def search() -> DataFrame:
        paths = _search_paths(
            spool(_deduplicate_arcs(_symmetrize_edges(edges, "length"))),
            origins.select("node").distinct(),
            ["node"],
        )
        return paths.selectExpr("node", "distance", "goal AS origin")

    return materialize_with_cleanup(edges.sparkSession, search)


def _deduplicate_arcs(arcs: DataFrame) -> DataFrame:
    return (
        arcs.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("length").cast("bigint").alias("length"))
    )


def _search_paths(arcs: DataFrame, goals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the shortest ``distance`` from a ``node`` to a ``goal`` for each value of ``keys``.

    Each iteration extends only the paths that improved in the previous one (Bellman-Ford). In a
    long search, each iteration also contracts some of the low-degree nodes, as in contraction
    hierarchies (Geisberger et al. 2008), so chains, trees and ladders take a logarithmic number
    of iterations. Paths for contracted nodes are resolved afterwards, in reverse contraction order.
    """

    def keep_shortest(paths: DataFrame, *tiebreakers: str) -> DataFrame:
        return keep_first(paths, keys, ["distance", "goal", *tiebreakers])

    def extend_paths(arc_subset: DataFrame, paths: DataFrame) -> DataFrame:
        extended = join_on(arc_subset, paths.withColumnRenamed("node", "dst"), "dst")
        return spool(
            keep_shortest(
                extended.selectExpr(
                    "src AS node", "goal", "distance + length AS distance"
                )
            )
        )

    def accumulate_paths(paths: DataFrame) -> list[DataFrame]:
        return (
            [*known_paths, paths]
            if len(known_paths) < _MAX_OPEN_TABLES
            else [spool(keep_shortest(union_all([*known_paths, paths])))]
        )

    frontier = spool(goals.selectExpr("node", "node AS goal", "0L AS distance"))
    known_paths, contracted_out_arcs = [frontier], []
    for step in count():
        active_arcs = arcs
        if step >= PLAIN_STEPS:
            in_arcs, out_arcs, arcs = _bypass(arcs, step)
            active_arcs = arcs.unionByName(in_arcs)
            contracted_out_arcs.append(out_arcs)
        candidates = extend_paths(active_arcs, frontier)
        if candidates.isEmpty():
            break
        existing = join_on(
            union_all(known_paths), candidates.select(*keys), keys, "left_semi"
        ).withColumn("is_new", lit(False))
        frontier = keep_shortest(
            candidates.withColumn("is_new", lit(True)).unionByName(existing), "is_new"
        ).filter("is_new")
        known_paths = accumulate_paths(candidates)
    for out_arcs in reversed(contracted_out_arcs):
        known_paths = accumulate_paths(extend_paths(out_arcs, union_all(known_paths)))
    return keep_shortest(union_all(known_paths))


def _bypass(arcs: DataFrame, step: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Contract an independent set of nodes and return their incoming arcs, their outgoing arcs and the new graph.

    A node is eligible if contracting it adds at most a few more shortcuts than the arcs it removes.
    """
    endpoints = arcs.selectExpr("stack(2, src, 0, 1, dst, 1, 0) AS (node, entry, exit)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits")
    )
    eligible_nodes = spool(
        degrees.filter("double(entries) * exits <= entries + exits + 3").select("node")
    )
    conflicts = join_on(
        join_on(arcs, eligible_nodes.toDF("src"), "src", "left_semi"),
        eligible_nodes.toDF("dst"),
        "dst",
        "left_semi",
    )
    deferred_nodes = conflicts.select(
        greatest(_rank("src", step), _rank("dst", step))["node"].alias("node")
    )
    contracted_nodes = spool(eligible_nodes.join(deferred_nodes, "node", "left_anti"))

    def filter_arcs(endpoint_col: str, arc_subset: DataFrame, how: str) -> DataFrame:
        return join_on(
            arc_subset, contracted_nodes.toDF(endpoint_col), endpoint_col, how
        )

    in_arcs = filter_arcs("dst", arcs, "left_semi")
    out_arcs = filter_arcs("src", arcs, "left_semi")
    shortcuts = join_on(
        in_arcs.toDF("src", "via", "before"),
        out_arcs.toDF("via", "dst", "after"),
        "via",
    )
    remaining_arcs = filter_arcs(
        "src", filter_arcs("dst", arcs, "left_anti"), "left_anti"
    )
    return (
        in_arcs,
        out_arcs,
        spool(
            _deduplicate_arcs(
                remaining_arcs.union(
                    shortcuts.selectExpr("src", "dst", "before + after")
                )
            )
        ),
    )
