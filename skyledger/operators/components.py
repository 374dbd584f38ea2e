"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). The
graph shrinks by a constant factor per iteration, so even a long chain takes O(log n) iterations.
"""

from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.sources.scratch import materialize_with_metrics

# The partition count shrinks with the graph, down to a single partition that needs no shuffle.
_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node linked to another node by an edge (a, b).

    Each component's ID is one of its nodes, chosen deterministically.
    """
    graph = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    mappings = []
    for seed in count():
        graph, stats = materialize_with_metrics(
            graph.filter("a <> b").distinct(), edges="count(*)"
        )
        if not stats["edges"]:
            break
        graph = graph.coalesce(ceil(stats["edges"] / _EDGES_PER_TASK))
        # Map each node to the node with the lowest hash among itself and its neighbours.
        min_neighbour = f"min_by(b, xxhash64({seed}, b))"
        representative = (
            f"if(xxhash64({seed}, a) < min(xxhash64({seed}, b)), a, {min_neighbour})"
        )
        mapping = graph.groupBy("a").agg(expr(representative)).toDF("node", "component")
        mappings.append(mapping)
        graph = (
            graph.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .selectExpr("new_a AS a", "new_b AS b")
        )

    labels = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels
