"""Cover trees over unit vectors, with a dual-tree traversal that finds all pairs meeting a cosine threshold.

Vectors are treated as points on the unit sphere. Tree levels have radii 2, 1, 1/2 and so on (Beygelzimer, Kakade and
Langford, 2006): a node's children are more than their level's radius apart, each covers its own points within that
radius, and the first child shares its parent's centre. A node with only a few points has one leaf per point.

Two trees are traversed together (Curtin et al., 2013). A node pair is pruned if the distance between its centres
exceeds the distance threshold plus both covering radii, and is accepted in full if it is below the threshold minus both.
"""

import heapq
from collections import deque
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple, Self

import numpy as np

from isopleth.llm.arrays import lengths_to_offsets, concat_ranges
from isopleth.llm.vectors import pad_to_width

_LEAF_POINTS = 16
# Radius of the finest level. Single precision can't distinguish points that are much closer than this.
_MIN_RADIUS = 2.0**-6
_CANDIDATES_AT_ONCE, _NODES_AT_ONCE = 256, 1024


class CoverTree(NamedTuple):
    """An array-backed cover tree, rooted at node 0.

    Node i covers the ``size[i]`` vectors starting at ``start[i]``, all within ``radius[i]`` of the first. It has
    ``children[i]`` children, stored consecutively from ``first_child[i]``. A leaf (one vector) is its own child.
    """

    vectors: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build a tree from nonzero vectors, and return it with the permutation that puts them in tree order."""
        points = normalize_vectors(vectors)
        order = np.arange(len(vectors))
        start, size, internal_nodes = [0], [len(vectors)], {}
        queue = deque([(0, 2.0)] if len(vectors) > 1 else [])
        while queue:
            node, level_radius = queue.popleft()
            members = order[start[node] : start[node] + size[node]]
            radius = np.linalg.norm(points[members] - points[members[0]], axis=1).max()
            # Skip levels at which the node would be its own only child.
            level_radius /= 2
            while level_radius >= max(radius, _MIN_RADIUS):
                level_radius /= 2
            sizes = np.ones(len(members), int)
            if len(members) > _LEAF_POINTS and level_radius >= _MIN_RADIUS:
                centre_ids = _build_greedy_net(
                    points[members].astype(np.float32), level_radius
                )
                members[:], sizes = (
                    members[np.argsort(centre_ids, kind="stable")],
                    np.unique(centre_ids, return_counts=True)[1],
                )
            internal_nodes[node] = radius, len(start), len(sizes)
            queue += (
                (len(start) + child, level_radius)
                for child in np.flatnonzero(sizes > 1).tolist()
            )
            start += (start[node] + lengths_to_offsets(sizes)[:-1]).tolist()
            size += sizes.tolist()

        radius = np.zeros(len(start))
        first_child = np.arange(len(start))
        children = np.ones(len(start), int)
        for node, fields in internal_nodes.items():
            radius[node], first_child[node], children[node] = fields
        return (
            cls(
                vectors[order],
                np.array(start),
                np.array(size),
                radius,
                first_child,
                children,
            ),
            order,
        )

    def crown(self, max_nodes: int, tight: float) -> list[int]:
        """Return up to ``max_nodes`` nodes that partition the vectors, expanding the widest first, down to radius ``tight``."""
        heap, selected = [(-self.radius[0], 0)], []
        while heap:
            node = heapq.heappop(heap)[1]
            if (
                self.radius[node] <= tight
                or len(heap) + len(selected) + self.children[node] > max_nodes
            ):
                selected.append(node)
                continue
            for child in range(
                self.first_child[node], self.first_child[node] + self.children[node]
            ):
                heapq.heappush(heap, (-self.radius[child], child))
        return selected


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, in double precision."""
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_euclidean(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs in which every left vector meets the cosine ``threshold`` with every right vector.

    Each matching vector pair belongs to exactly one node pair. If both trees are the same object, each match is
    reported in one direction only, and every vector appears in one pair of a node with itself.
    """
    root = np.zeros(1, int)
    return _Traversal(left, right, threshold).visit(root, root, np.ones((1, 1), bool))


class _Traversal:
    """Vectorized dual-tree traversal over a matrix of left by right nodes, with a mask marking the active pairs."""

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self.left = left
        self.right = right
        self.threshold = threshold
        self.reach = cosine_to_euclidean(threshold)
        self.width = max(left.vectors.shape[1], right.vectors.shape[1])
        self.points = [
            pad_to_width(normalize_vectors(tree.vectors).astype(np.float32), self.width)
            for tree in (left, right)
        ]
        # Upper bound on single-precision rounding error. Pairs this close to a bound are neither pruned nor accepted.
        self.slack = (self.width + 64) * 2.0**-21

    def visit(
        self, rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Prune node pairs that are out of range, accept those fully in range, and verify or expand the rest.

        On each side, the nodes are either all leaves or all internal nodes.
        """
        if self.left is self.right:
            mask = mask & (self.left.start[rows, None] <= self.right.start[columns])
        rows, columns, mask = _trim_mask(rows, columns, mask)
        rows, columns, mask = _trim_mask(
            rows, columns, mask & (self._margins(rows, columns, 1) >= -self.slack)
        )
        if (
            mask.size
            and self.left.radius[rows].min() + self.right.radius[columns].min()
            < self.reach
        ):
            accepted = mask & (self._margins(rows, columns, -1) > self.slack)
            accepted &= (
                self.left.radius[rows, None] < self.reach - self.right.radius[columns]
            )
            yield _mask_to_pairs(rows, columns, accepted)
            rows, columns, mask = _trim_mask(rows, columns, mask & ~accepted)
        if (self.left.size[rows] == 1).all() and (self.right.size[columns] == 1).all():
            yield from self._verified(*_mask_to_pairs(rows, columns, mask))
            return
        for (row_idx, left_nodes), (col_idx, right_nodes) in product(
            _iter_child_batches(self.left, rows),
            _iter_child_batches(self.right, columns),
        ):
            all_active = mask[
                row_idx[0] : row_idx[-1] + 1, col_idx[0] : col_idx[-1] + 1
            ].all()
            child_mask = (
                np.ones((len(left_nodes), len(right_nodes)), bool)
                if all_active
                else mask.take(col_idx, axis=1)[row_idx]
            )
            yield from self.visit(left_nodes, right_nodes, child_mask)

    def _margins(self, rows: np.ndarray, columns: np.ndarray, sign: int) -> np.ndarray:
        """Compute ((reach + sign * sum of radii)^2 - centre distance^2) / 2 for all pairs in one matrix product."""
        a = self.reach / 2 + sign * self.left.radius[rows]
        b = self.reach / 2 + sign * self.right.radius[columns]
        left = [
            self.points[0][self.left.start[rows]],
            np.column_stack([a, a * a / 2 - 1, np.ones_like(a)]),
        ]
        right = [
            self.points[1][self.right.start[columns]],
            np.column_stack([b, np.ones_like(b), b * b / 2]),
        ]
        return np.hstack(left, dtype=np.float32) @ np.hstack(right, dtype=np.float32).T

    def _verified(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = _NODES_AT_ONCE**2 // self.width + 1
        for start in range(0, len(rows), batch_size):
            left_nodes = rows[start : start + batch_size]
            right_nodes = columns[start : start + batch_size]
            a = pad_to_width(
                _rescale(self.left.vectors[self.left.start[left_nodes]]), self.width
            )
            b = pad_to_width(
                _rescale(self.right.vectors[self.right.start[right_nodes]]), self.width
            )
            is_linked = (a * b).sum(axis=1) / np.sqrt(
                (a * a).sum(axis=1) * (b * b).sum(axis=1)
            ) >= self.threshold
            yield left_nodes[is_linked], right_nodes[is_linked]


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Convert to doubles, scaled so that squaring neither overflows nor underflows. Power-of-two scaling is exact."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius``. A point becomes a centre if no earlier centre covers it."""
    centre_ids = np.empty(len(points), int)
    unassigned = np.arange(len(points))
    min_cosine = 1 - radius**2 / 2
    while len(unassigned):
        candidates = unassigned[:_CANDIDATES_AT_ONCE]
        covers = np.tril(points[candidates] @ points[candidates].T >= min_cosine, -1)
        is_centre, centre_ids[candidates] = ~covers.any(axis=1), candidates
        for candidate in np.flatnonzero(~is_centre):
            covering_centres = candidates[covers[candidate] & is_centre]
            is_centre[candidate] = not len(covering_centres)
            centre_ids[candidates[candidate]] = (
                covering_centres[0] if len(covering_centres) else candidates[candidate]
            )
        centres = candidates[is_centre]
        unassigned = unassigned[len(candidates) :]
        similarity = points[centres] @ points[unassigned].T
        is_covered = similarity.max(axis=0) >= min_cosine
        centre_ids[unassigned[is_covered]] = centres[
            similarity[:, is_covered].argmax(axis=0)
        ]
        unassigned = unassigned[~is_covered]
    return centre_ids


def _iter_child_batches(
    tree: CoverTree, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (parent positions in ``nodes``, child nodes), batching leaves and internal nodes separately."""
    counts = tree.children[nodes]
    parents = np.repeat(np.arange(len(nodes)), counts)
    children = concat_ranges(tree.first_child[nodes], counts)
    for group in (
        np.flatnonzero(tree.size[children] == 1),
        np.flatnonzero(tree.size[children] > 1),
    ):
        for start in range(0, len(group), _NODES_AT_ONCE):
            batch = group[start : start + _NODES_AT_ONCE]
            yield parents[batch], children[batch]


def _trim_mask(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns that have no active pair in the mask."""
    if not (active_rows := mask.any(axis=1)).all():
        rows, mask = rows[active_rows], mask[active_rows]
    if not (active_columns := mask.any(axis=0)).all():
        columns = columns[active_columns]
        mask = mask.compress(active_columns, axis=1)
    return rows, columns, mask


def _mask_to_pairs(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row, column = np.divmod(np.flatnonzero(mask), max(len(columns), 1))
    return rows[row], columns[column]
