"""An R-tree over labelled integer points for exact inner product search.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997), sorting by label first.
A bounding box gives an interval for each coordinate's product, and their sum bounds the score of every point inside.
The search is best-first, and a batch of queries shares one priority queue so that scoring a node takes a single matrix
product. Adjacent queries with the same point but different score ranges share one row of that product.
"""

import heapq
from dataclasses import dataclass
from math import ceil

import numpy as np

from isopleth.llm.arrays import lengths_to_offsets, parent_indices, runs
from isopleth.llm.vectors import pad_to_width

LEAST = np.iinfo(np.int64).min
MOST = np.iinfo(np.int64).max
LEAF_POINTS, FAN_OUT = 128, 16


@dataclass(frozen=True)
class Queries:
    """A batch of queries for points scoring from ``low`` to ``high``. At ``low``, only ids up to ``last_id`` match.

    If ``same_label`` is set, matches must have the query's label and a different id. Otherwise their label must differ.
    """

    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    last_id: np.ndarray
    same_label: bool


@dataclass(frozen=True)
class _Level:
    """One level's bounding boxes. Each corner's last column is the label, and ``below[i]`` lists node i's children."""

    low: np.ndarray
    high: np.ndarray
    below: list[np.ndarray]


class RTree:
    """An index over a non-empty array of integer ``points``, with their ``ids`` and integer ``labels``."""

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        leaf_points: int = LEAF_POINTS,
    ):
        self.points = points
        self.ids = ids
        self.labels = labels
        self.levels: list[_Level] = []
        low = high = np.column_stack([points, labels])
        while len(low) > 1 or not self.levels:
            node_size = FAN_OUT if self.levels else leaf_points
            order = sort_tile_order(low / 2 + high / 2, node_size)
            starts = np.arange(0, len(low), node_size)
            low = np.minimum.reduceat(low[order], starts)
            high = np.maximum.reduceat(high[order], starts)
            self.levels.append(_Level(low, high, np.split(order, starts[1:])))

    def search(
        self, queries: Queries, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``count`` points by descending score, then id, as query, id and score arrays."""
        state = _SearchState(self, queries, count)
        state.offer(len(self.levels) - 1, np.zeros(1, int), np.arange(len(queries.ids)))
        while state.queue:
            _, level, node, active_queries, upper_bounds = heapq.heappop(state.queue)
            # Thresholds may have risen since the node was queued. An equal upper bound can still win the id tie-break.
            if len(
                active_queries := active_queries[
                    upper_bounds >= state.floor[active_queries]
                ]
            ):
                children = self.levels[level].below[node]
                if level:
                    state.offer(level - 1, children, active_queries)
                else:
                    state.scan(children, active_queries)
        query_idx, rank = np.nonzero(np.arange(count) < state.held[:, None])
        return query_idx, state.ids[query_idx, rank], state.scores[query_idx, rank]


def sort_tile_order(centres: np.ndarray, tile_size: int) -> np.ndarray:
    """Return the Sort-Tile-Recursive ordering, in which every ``tile_size`` consecutive rows form a tile.

    Rows are sorted by one axis and split into slabs, and each slab is then sorted by the next axis. The last axis goes
    first, with one slab per value. The rest follow by descending standard deviation, because in high dimensions slabs
    shrink to a single tile before every axis has been used.
    """
    order = np.argsort(centres[:, -1], kind="stable")
    bounds = runs(centres[order, -1])
    axes = np.argsort(-centres[:, :-1].std(axis=0), kind="stable")
    slabs = list(zip(bounds, bounds[1:]))
    for depth, axis in enumerate(axes):
        oversized, slabs = [
            (start, stop) for start, stop in slabs if stop - start > tile_size
        ], []
        for start, stop in oversized:
            order[start:stop] = order[start:stop][
                np.argsort(centres[order[start:stop], axis], kind="stable")
            ]
            num_tiles = ceil(stop / tile_size) - start // tile_size
            slab_size = tile_size * ceil(
                num_tiles / ceil(num_tiles ** (1 / (len(axes) - depth)))
            )
            splits = [
                start,
                *range(start // tile_size * tile_size + slab_size, stop, slab_size),
                stop,
            ]
            slabs += zip(splits, splits[1:])
    return order


class _SearchState:
    """The priority queue of nodes and each query's best results so far.

    ``floor`` is a query's pruning threshold, which is its lowest retained score once it has ``count`` results.
    """

    def __init__(self, tree: RTree, queries: Queries, count: int):
        self.tree = tree
        self.queries = queries
        self.queue = []
        self.floor = queries.low.copy()
        self.last_id = queries.last_id.copy()
        self.scores, self.ids = np.zeros((2, len(queries.ids), count), np.int64)
        self.held = np.zeros(len(queries.ids), int)

        root = tree.levels[-1]
        width = tree.points.shape[1]
        query_points = pad_to_width(queries.points, width)[:, :width]
        max_abs_coords = np.abs(
            np.concatenate([root.low, root.high])[:, :-1].astype(float)
        ).max(axis=0)
        # Use the narrowest dtype that represents every partial sum exactly, or Python ints for very large components.
        score_bound = (np.abs(query_points.astype(float)) @ max_abs_coords).max()
        self.points = query_points.astype(
            np.float32
            if score_bound < 2**23
            else float if score_bound < 2**52 else object
        )
        self.point_of = lengths_to_offsets(
            (query_points[1:] != query_points[:-1]).any(axis=1)
        )
        self.signed = np.concatenate(
            [np.maximum(self.points, 0), np.minimum(self.points, 0)], axis=1
        )

    def offer(self, level: int, nodes: np.ndarray, active_queries: np.ndarray) -> None:
        """Enqueue each node with the active queries for which its bounding box may contain a match."""
        low = self.tree.levels[level].low[nodes]
        high = self.tree.levels[level].high[nodes]
        corners = np.block([[high[:, :-1], low[:, :-1]], [low[:, :-1], high[:, :-1]]])
        representatives, group_ids = self._by_point(active_queries)
        upper, lower = np.split(
            _inner_products(corners, self.signed[representatives]).take(
                group_ids, axis=1
            ),
            2,
        )
        label = self.queries.labels[active_queries]
        max_score = self.queries.high[active_queries]
        if self.queries.same_label:
            label_mask = (low[:, -1:] <= label) & (label <= high[:, -1:])
        else:
            label_mask = (low[:, -1:] != label) | (label != high[:, -1:])
        upper_bounds = np.minimum(upper, max_score)
        for node, mask, node_bounds in zip(
            nodes,
            label_mask
            & (lower <= max_score)
            & (upper_bounds >= self.floor[active_queries]),
            upper_bounds,
        ):
            if mask.any():
                heapq.heappush(
                    self.queue,
                    (
                        -int(node_bounds[mask].max()),
                        level,
                        node,
                        active_queries[mask],
                        node_bounds[mask],
                    ),
                )

    def scan(self, entries: np.ndarray, active_queries: np.ndarray) -> None:
        """Score the points of a leaf and keep those that meet or exceed a query's threshold."""
        representatives, group_ids = self._by_point(active_queries)
        scores = _inner_products(
            self.tree.points[entries], self.points[representatives]
        )
        has_candidates = scores.max(axis=0)[group_ids] >= self.floor[active_queries]
        active_queries = active_queries[has_candidates]
        scores = scores.T[group_ids[has_candidates]]
        in_range = np.flatnonzero(
            (scores >= self.floor[active_queries, None])
            & (scores <= self.queries.high[active_queries, None])
        )
        query_idx = active_queries[in_range // len(entries)]
        point_idx = entries[in_range % len(entries)]
        score = scores.ravel()[in_range]
        ids = self.tree.ids[point_idx]
        is_same_label = self.tree.labels[point_idx] == self.queries.labels[query_idx]
        is_match = (
            is_same_label & (ids != self.queries.ids[query_idx])
            if self.queries.same_label
            else ~is_same_label
        )
        is_match &= (score > self.floor[query_idx]) | (ids <= self.last_id[query_idx])
        if is_match.any():
            self._keep(query_idx[is_match], ids[is_match], score[is_match])

    def _by_point(self, active_queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group consecutive queries with equal points. Return each group's first query and each query's group index."""
        bounds = runs(self.point_of[active_queries])
        return active_queries[bounds[:-1]], parent_indices(bounds)

    def _keep(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        count = self.scores.shape[1]
        changed = np.unique(query_idx)
        row, rank = np.nonzero(np.arange(count) < self.held[changed, None])
        query_idx = np.append(query_idx, changed[row])
        existing = (changed[row], rank)
        ids = np.append(ids, self.ids[existing])
        scores = np.append(scores, self.scores[existing])
        order = np.lexsort((ids, ~scores, query_idx))
        bounds = runs(query_idx[order])
        rank = np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds))
        order = order[rank < count]
        rank = rank[rank < count]
        self.ids[query_idx[order], rank], self.scores[query_idx[order], rank] = (
            ids[order],
            scores[order],
        )
        self.held[changed] = np.minimum(np.diff(bounds), count)
        full = changed[self.held[changed] == count]
        self.floor[full], self.last_id[full] = self.scores[full, -1], self.ids[full, -1]


def _inner_products(vectors: np.ndarray, query_points: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products in the dtype of ``query_points``, clipped to the int64 range."""
    products = vectors.astype(query_points.dtype) @ query_points.T
    return (
        np.clip(products, LEAST, MOST) if query_points.dtype == object else products
    ).astype(np.int64)
