"""A Vamana graph with robust pruning over one shard of vectors (Subramanya et al., 2019).

Search and pruning are vectorised over batches of nodes. Node lists are padded with -1.
"""

from dataclasses import dataclass

import numpy as np

ENTRY_POINTS = 32
BATCH_SIZE = 256

# Distances are computed in chunks small enough to fit in the CPU cache.
_CACHED_BYTES = 120 << 10
# Components are clipped to this magnitude so that their sums of squares do not overflow float32.
_FARTHEST = 1e15
_EMPTY = np.iinfo(np.int64).max - 1


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters. Pruning keeps up to ``degree`` edges and reruns when a node exceeds 1.5 times that.

    Candidate edges come from a beam search of width ``build_beam``. A candidate is dropped if an already
    selected neighbour is closer to it than the node is, by a factor of ``alpha``.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2

    @property
    def capacity(self) -> int:
        return self.degree + self.degree // 2


class Graph:
    """A graph over distinct ``points`` in arbitrary order. Each row of ``edges`` is one point's adjacency list."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self._points = points
        self.edges = edges

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> "Graph":
        """Build the graph by inserting points in batches that are small relative to its current size."""
        edges = np.full((len(points), settings.capacity), -1, np.int32)
        size = 1
        graph = cls(_rescale_to_float32(points), edges)
        while size < len(points):
            nodes = np.arange(
                size, min(len(points), size + min(BATCH_SIZE, size // 4 + 1))
            )
            visited = graph._walk(graph._points[nodes], settings.build_beam, size)[1]
            graph._prune(nodes, visited, settings)
            graph._link_back(nodes, settings)
            size += len(nodes)
        return cls(points, edges)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found by greedy search for each query."""
        return self._walk(queries, beam_width, len(self._points))[0]

    def _walk(
        self, queries: np.ndarray, beam_width: int, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search over the first ``size`` nodes, and return the final beams and the visited nodes.

        The search starts from several entry points, and every node has an implicit edge to the next node id.
        This makes every node reachable and avoids getting stuck in a dense cluster with no outgoing edges.
        """
        rows = np.arange(len(queries))
        beams = _SearchBeams(len(queries), beam_width, size)
        visited = []
        # Each query has one slot for the -1 padding, always marked as seen, followed by one slot per node.
        unseen = np.ones(len(rows) * (size + 1), bool)
        unseen[:: size + 1] = False
        candidates = np.tile(np.arange(min(size, ENTRY_POINTS)), (len(rows), 1))
        while len(rows):
            slots = (candidates + (rows * (size + 1) + 1)[:, None]).ravel()
            new_idx = np.flatnonzero(unseen.take(slots))
            unseen[slots.take(new_idx)] = False
            distances = self._distances(
                candidates.take(new_idx),
                queries,
                rows.take(new_idx // candidates.shape[1]),
            )
            rows, current = beams.advance(rows, candidates, new_idx, distances)
            visited.append(np.full(len(queries), -1, np.int32))
            visited[-1][rows] = current
            edges = self.edges.take(current, axis=0)
            successors = (current[:, None] + 1) % size
            edges[edges == successors] = -1
            candidates = np.hstack([edges, successors])
        return beams.nodes(), np.column_stack(visited)

    def _distances(
        self, nodes: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each ``nodes[i]`` to ``queries[rows[i]]``."""
        distances = np.empty(len(nodes))
        chunk_size = max(1, _CACHED_BYTES // queries[0].nbytes)
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = self._points.take(nodes[chunk], axis=0)
            diffs -= queries.take(rows[chunk], axis=0)
            distances[chunk] = np.vecdot(diffs, diffs)
        return distances

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Select diverse neighbours from each node's distinct candidates: a strict pass, then one relaxed by alpha."""
        diffs = self._points.take(candidates, axis=0)
        diffs -= self._points[nodes, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1).copy()
        sq_norms = np.einsum("ijj->ij", dot_products).copy()
        remaining = np.where(candidates >= 0, sq_norms, np.inf)
        dist_to_selected = np.full_like(sq_norms, np.inf)
        degrees = np.zeros(len(nodes), int)
        self.edges[nodes] = -1
        for factor in (1.0, settings.alpha**2):
            rows = np.flatnonzero(degrees < settings.degree)
            while len(rows):
                eligible = remaining[rows]
                eligible = np.where(
                    factor * dist_to_selected[rows] > eligible, eligible, np.inf
                )
                nearest = eligible.argmin(axis=1)
                has_candidate = eligible[np.arange(len(rows)), nearest] < np.inf
                rows = rows[has_candidate]
                nearest = nearest[has_candidate]
                self.edges[nodes[rows], degrees[rows]] = candidates[rows, nearest]
                dist_to_nearest = (
                    sq_norms[rows]
                    + sq_norms[rows, nearest, None]
                    - 2 * dot_products[rows, nearest]
                )
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], dist_to_nearest
                )
                remaining[rows, nearest] = np.inf
                degrees[rows] += 1
                rows = rows[degrees[rows] < settings.degree]

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges for the newly inserted nodes, and prune neighbours that exceed capacity."""
        src_idx, slot = np.nonzero(self.edges[nodes] >= 0)
        dst_nodes = self.edges[nodes[src_idx], slot]
        order = np.argsort(dst_nodes, kind="stable")
        neighbours, first_idx, row = np.unique(
            dst_nodes[order], return_index=True, return_inverse=True
        )
        slots = (
            (self.edges[neighbours] >= 0).sum(axis=1)[row]
            + np.arange(len(order))
            - first_idx[row]
        )
        adjacency = np.full(
            (len(neighbours), slots.max(initial=settings.capacity) + 1), -1, np.int32
        )
        adjacency[:, : settings.capacity] = self.edges[neighbours]
        adjacency[row, slots] = nodes[src_idx[order]]
        self.edges[neighbours] = adjacency[:, : settings.capacity]

        degrees = (adjacency >= 0).sum(axis=1)
        over_capacity = np.argsort(degrees)[
            np.count_nonzero(degrees <= settings.capacity) :
        ]
        for start in range(0, len(over_capacity), BATCH_SIZE // 2):
            batch = over_capacity[start : start + BATCH_SIZE // 2]
            self._prune(
                neighbours[batch], adjacency[batch, : degrees[batch].max()], settings
            )


class _SearchBeams:
    """The nearest nodes found so far for each query, sorted by distance.

    Each entry is bit-packed into one integer so that a plain sort ranks them: the high bits of the squared
    distance, then the node id, then a flag that stays set until the node is visited.
    """

    def __init__(self, num_queries: int, width: int, size: int):
        self._entries = np.full((num_queries, width), _EMPTY)
        self._low_bits = (2 << size.bit_length()) - 1

    def advance(
        self,
        rows: np.ndarray,
        candidates: np.ndarray,
        new_idx: np.ndarray,
        distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge in the candidates at flat indices ``new_idx``. Return the active rows and each one's next node."""
        new_entries = np.full(candidates.shape, _EMPTY)
        new_entries.ravel()[new_idx] = (
            distances.view(np.int64) & ~self._low_bits
            | candidates.take(new_idx) << 1
            | 1
        )
        merged = np.hstack([self._entries[rows], new_entries])
        merged.sort(axis=1)
        merged = merged[:, : self._entries.shape[1]]
        nearest = np.arange(len(rows)), (merged & 1).argmax(axis=1)
        selected = merged[nearest]
        merged[nearest] = selected & ~1
        self._entries[rows] = merged
        is_active = selected & 1 == 1
        return rows[is_active], (selected[is_active] & self._low_bits) >> 1

    def nodes(self) -> np.ndarray:
        return np.where(
            self._entries == _EMPTY, -1, (self._entries & self._low_bits) >> 1
        )


def _rescale_to_float32(points: np.ndarray) -> np.ndarray:
    """Centre, scale and clip the points to fit float32, which is precise enough for selecting edges."""
    centred = points - np.median(points, axis=0)
    scale = np.median(np.abs(centred).max(axis=1)) or 1.0
    return np.clip(centred / scale, -_FARTHEST, _FARTHEST).astype(np.float32)
