"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.operators.frames import aggregate
from seatwright.operators.joins import lookup
from seatwright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    Uses randomised contraction: each iteration maps every node to whichever of itself and its neighbours has
    the smallest hash under a new seed. This removes a constant fraction of the nodes for any graph topology,
    so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, *In-database
    Connected Component Analysis*, 2020). Fully contracted components drop out of the edge list, so later
    iterations are cheap.
    """
    mappings = []
    remaining = materialize(edges, "edges")
    while not remaining.isEmpty():
        neighbours = remaining.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative_sql = (
            f"min(struct(xxhash64(neighbour, {len(mappings)}), neighbour)).neighbour"
        )
        mapping = materialize(
            aggregate(neighbours, ["node"], component=representative_sql), "merges"
        )
        mappings.append(mapping)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            relabelled = lookup(
                remaining,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                spread_by=other_endpoint,
            )
            remaining = relabelled.selectExpr(
                f"component AS {endpoint}", other_endpoint
            )
        contracted = remaining.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining = materialize(contracted.distinct(), "edges")

    labels = (
        mappings.pop()
        if mappings
        else remaining.selectExpr("a AS node", "a AS component")
    )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        resolved = lookup(mapping, final_labels, ["component"], spread_by="node")
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return labels
