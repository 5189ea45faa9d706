"""Group linked nodes into connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatwright.operators.components import connected_components
from seatwright.operators.frames import aggregate, extend
from seatwright.sources.scratch import materialize

MAX_TASK_LINKS_KEY = "spark.seatwright.taskLinks"
MAX_TASK_LINKS_DEFAULT = 500_000


def group_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label ``nodes`` (``node``, ``first_id``) with their ``component`` and its smallest id, ``component_id``.

    ``edges`` (``a``, ``b``) is counted first. Up to ``spark.seatwright.taskLinks`` edges (a few megabytes) are merged
    in a single task, and larger graphs use distributed contraction. Both strategies produce the same components.
    """
    if edges.count() <= int(
        edges.sparkSession.conf.get(MAX_TASK_LINKS_KEY, str(MAX_TASK_LINKS_DEFAULT))
    ):
        labels = edges.coalesce(1).mapInArrow(_merge_links, "node long, component long")
    else:
        labels = connected_components(edges)
    labelled = materialize(
        extend(
            nodes.join(labels, "node", "left"), component="coalesce(component, node)"
        ),
        "nodes",
    )
    component_ids = materialize(
        aggregate(labelled, ["component"], component_id="min(first_id)"), "components"
    )
    return labelled.join(component_ids, "component")


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct node and the smallest node in its component, preserving components with one edge per node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]


def _merge_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(contract_to_stars(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "component"],
        )
