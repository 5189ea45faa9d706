"""Cluster large groups of near-duplicates into balls so that their links can be counted without pairwise comparison.

Two unit vectors are linked if their Euclidean distance is within a threshold. By the triangle inequality, all vectors
within half that threshold of a centre are linked to each other, and the centres and radii of two balls often prove
that either all or none of their pairs are linked. Centres are chosen from samples of oversized cells. This is only an
optimization: vectors not assigned to a ball fall back to tiled pairwise comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatwright.llm import binary_codes
from seatwright.llm.arrays import pairwise_distances
from seatwright.llm.frames import map_rows, stored_step
from seatwright.llm.grid import matrix_to_list_array
from seatwright.operators.frames import aggregate, extend, create_summary_df
from seatwright.operators.joins import lookup
from seatwright.sources.scratch import materialize

# Sentinel ``ball`` value for unassigned vectors.
NO_BALL = -1

_CENTRES_SCHEMA = "scope long, ball long, cells array<int>, centre array<double>"
_BALLS_SCHEMA = "ball long, centre array<double>, radius double, hub long, weight long, members long"

# Minimum fraction of its sample that a ball must cover, and the number of partitionings in which a centre is a
# candidate for the vectors that share its cell.
_MIN_BALL_FRACTION = 1 / 16
_NUM_CANDIDATE_CENTRES = 3


def cluster_into_balls(
    coded: DataFrame, max_distance: float, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``coded`` vectors with a ``ball`` column added, and a DataFrame of the balls.

    Each ball has a ``centre``, a ``radius``, a representative node (``hub``), a member count (``members``) and the
    sum of its members' ``copies`` (``weight``).
    """
    first_cell_df = extend(coded, cell="cells[0]")
    oversized_df = materialize(
        aggregate(first_cell_df, ["scope", "cell"], rows="count(*)").filter(
            f"rows > {tile_size}"
        ),
        "crowded",
    )
    if oversized_df.isEmpty():
        return extend(coded, ball=f"{NO_BALL}L"), create_summary_df(
            coded.sparkSession, [], _BALLS_SCHEMA
        )
    sample = lookup(
        first_cell_df,
        oversized_df,
        ["scope", "cell"],
        "inner",
        spread_by="node",
        counted_by="rows",
    )
    sample = sample.filter(
        f"pmod(xxhash64(node), ceil(rows / {tile_size})) = 0"
    ).groupBy("scope", "cell")
    centres = materialize(
        sample.applyInArrow(
            lambda table: _select_centres(table, max_distance / 2), _CENTRES_SCHEMA
        ),
        "centres",
    )
    members = _members(coded, centres, max_distance / 2)
    balls_df = aggregate(
        members,
        ["ball"],
        radius="max(reach)",
        hub="min(node)",
        weight="sum(copies)",
        members="count(*)",
    )
    return _with_balls(coded, members), materialize(
        balls_df.join(centres.select("ball", "centre"), "ball"), "balls"
    )


def all_pairs_linked_sql(max_distance: float) -> str:
    """Return SQL comparing balls ``one`` and ``other``: true if all pairs are linked, false if none are, null if unknown."""
    squared_diffs = "zip_with(one.centre, other.centre, (a, b) -> (a - b) * (a - b))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    radius_sum = "(one.radius + other.radius)"
    return f"CASE WHEN {distance} + {radius_sum} <= {max_distance!r}D THEN true WHEN {distance} - {radius_sum} > {max_distance!r}D THEN false END"


@stored_step
def wholesale_links(coded: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` for the ``linked`` ball pairs in ``meetings``, including self-pairs."""
    pairs_df = meetings.filter("linked").selectExpr(
        "one.ball", "one.hub", "one.members", "other.hub AS root", "other.weight"
    )
    pairs_df = materialize(pairs_df.distinct(), "pairs")
    totals_df = materialize(
        aggregate(pairs_df, ["ball", "hub", "members"], weight="sum(weight)"), "totals"
    )
    members = coded.filter(f"ball <> {NO_BALL}").select("node", "copies", "ball")
    members = lookup(
        members, totals_df, ["ball"], "inner", spread_by="node", counted_by="members"
    )
    hub_edges_df = pairs_df.selectExpr("hub", "root", "0L")
    return members.selectExpr("node", "hub AS root", "weight - copies AS links").union(
        hub_edges_df
    )


@stored_step
def _members(coded: DataFrame, centres: DataFrame, reach: float) -> DataFrame:
    """Assign each vector to the lowest-ID candidate ball whose centre is guaranteed to be within distance ``reach``."""
    explode_cells = (
        f"posexplode(slice(cells, 1, {_NUM_CANDIDATE_CENTRES})) AS (number, cell)"
    )
    centre_cells_df = materialize(
        centres.selectExpr("scope", "ball", "centre", explode_cells), "offers"
    )
    vector_cells_df = coded.selectExpr("scope", "node", "copies", "code", explode_cells)
    candidates_df = lookup(
        vector_cells_df,
        centre_cells_df,
        ["scope", "number", "cell"],
        "inner",
        spread_by="node",
    )
    distances_df = map_rows(
        candidates_df,
        _compute_reach,
        "reach double",
        ["node", "copies", "ball"],
        ["centre", "code"],
    )
    assigned_df = aggregate(
        distances_df.filter(f"reach <= {reach!r}D"),
        ["node", "copies"],
        first="min(struct(ball, reach))",
    )
    return assigned_df.select("node", "copies", "first.*")


@stored_step
def _with_balls(coded: DataFrame, members: DataFrame) -> DataFrame:
    return coded.join(members.select("node", "ball"), "node", "left").fillna(
        {"ball": NO_BALL}
    )


def _compute_reach(batch: pa.RecordBatch) -> dict:
    centres = batch["centre"].flatten().to_numpy().reshape(len(batch), -1)
    return {
        "reach": _distance_upper_bounds(centres, binary_codes.unpack(batch["code"]))
    }


def _distance_upper_bounds(
    centres: np.ndarray, codes: binary_codes.QuantizedVectors
) -> np.ndarray:
    return np.linalg.norm(codes.rounded - centres, axis=1) + codes.residuals


def _select_centres(sample: pa.Table, reach: float) -> pa.Table:
    """Greedily select ball centres from a sample.

    Each iteration takes the unassigned vector with the most neighbours, computes the mean of its neighbourhood at
    several radii, and keeps the mean that covers the most unassigned vectors.
    """
    sample = sample.sort_by("node")
    codes = binary_codes.unpack(sample["code"].combine_chunks())
    distances = pairwise_distances(codes.rounded, codes.rounded)
    bounds_from = partial(_distance_upper_bounds, codes=codes)
    adjacency, unassigned, min_size = (
        distances <= 2 * reach,
        np.ones(len(sample), bool),
        max(2, _MIN_BALL_FRACTION * len(sample)),
    )
    anchor_indices = []
    centres = np.empty((0, codes.rounded.shape[1]))
    while (
        neighbour_counts := (adjacency & unassigned).sum(axis=1) * unassigned
    ).max() >= min_size:
        pivot = neighbour_counts.argmax()
        distances[pivot, pivot] = 0
        means = [
            codes.rounded[unassigned & (distances[pivot] <= scale * reach)].mean(axis=0)
            for scale in (1, 1.5, 2)
        ]
        centre = max(
            means, key=lambda mean: np.sum(unassigned & (bounds_from(mean) <= reach))
        )
        member_indices = np.flatnonzero(unassigned & (bounds_from(centre) <= reach))
        if len(member_indices) >= min_size:
            anchor_indices.append(
                member_indices[bounds_from(centre)[member_indices].argmin()]
            )
            centres, unassigned[member_indices] = np.vstack([centres, centre]), False
        else:
            unassigned &= ~adjacency[pivot]
    anchors = (
        sample.take(np.array(anchor_indices, int))
        .select(["scope", "node", "cells"])
        .rename_columns({"node": "ball"})
    )
    return anchors.append_column("centre", matrix_to_list_array(centres))
