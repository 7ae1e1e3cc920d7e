"""Connected components by iterative graph contraction."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.runtime import materialize, union_all


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that has an edge, ignoring self-loops.

    `edges` has the bigint columns `a` and `b`. A component's id is the id of one of its nodes.

    Each iteration maps every node to the minimum of itself and its neighbours in a pseudo-random
    order, then relabels the edges. In expectation this removes a constant fraction of the nodes,
    regardless of graph topology. Even long chains therefore take a logarithmic number of
    iterations, on progressively smaller tables. Neighbours are aggregated and never collected,
    so high-degree nodes are safe. See Bögeholz, Brand and Todor, "In-database connected
    component analysis" (ICDE 2020).
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(materialize(_assign_leaders(edges, iteration)))
        relabelled_df = edges.join(mappings[-1].toDF("a", "new_a"), "a").join(
            mappings[-1].toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _normalize_edges(relabelled_df.selectExpr("new_a AS a", "new_b AS b"))
        )
    if not mappings:
        return edges.toDF("node", "component")

    # Later mappings are much smaller, so compose them before joining to the first.
    first, *rest = mappings
    composed_df = (
        _compose_mappings(first, reduce(_compose_mappings, rest)) if rest else first
    )
    return composed_df.toDF("node", "component")


def _compose_mappings(moves: DataFrame, later: DataFrame) -> DataFrame:
    joined_df = moves.join(later.toDF("leader", "next_leader"), "leader", "left")
    return joined_df.selectExpr("node", "coalesce(next_leader, leader) AS leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return (node, leader). Iteration 0 orders by id, contracting stars centred on their min id."""
    neighbours_df = union_all(
        [edges.toDF("node", "other"), edges.toDF("other", "node")]
    )
    sort_key = "{}" if iteration == 0 else f"xxhash64({iteration}, {{}})"
    candidate_sql = (
        f"if({sort_key.format('other')} < {sort_key.format('node')}, other, node)"
    )
    return (
        neighbours_df.selectExpr("node", f"{candidate_sql} AS choice")
        .groupBy("node")
        .agg(F.expr(f"min_by(choice, {sort_key.format('choice')}) AS leader"))
    )
