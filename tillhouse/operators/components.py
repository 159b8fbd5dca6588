"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-ranked neighbour under a new pseudo-random order.
This shrinks any graph by a constant factor, so even a long chain takes only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.joins import salted_join
from tillhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a `component`.

    The label is one of the component's nodes. Nodes with only self-loops are omitted. Neighbours
    are aggregated rather than collected, and joins are salted to handle high-degree nodes.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b"), "edges")
    merge_history: list[DataFrame] = []
    while not edges.isEmpty():
        merge_targets = materialize(
            _choose_merge_targets(edges, seed=len(merge_history)), "moves"
        )
        merge_history.append(merge_targets)
        edges = materialize(_contract_edges(edges, merge_targets), "edges")
    if not merge_history:
        return edges.selectExpr("a AS node", "b AS component")

    # Propagate labels in reverse, so each join is only as large as the graph at that iteration.
    labels = merge_history.pop().withColumnRenamed("target", "component")
    for merge_targets in reversed(merge_history):
        labels = salted_join(
            merge_targets, {("target",): labels.withColumnRenamed("node", "target")}
        )
        labels = labels.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> str:
        # The first iteration uses natural order to collapse stars centred on their smallest node.
        return f"xxhash64({seed}, {node})" if seed else node

    min_endpoint = f"if({sort_key('a')} < {sort_key('b')}, a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS choice")
        .groupBy("node")
        .agg(*named_exprs(target=f"min_by(choice, {sort_key('choice')})"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        salted_join(
            edges,
            {
                (endpoint,): merge_targets.toDF(endpoint, f"new_{endpoint}")
                for endpoint in "ab"
            },
            "inner",
        )
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
