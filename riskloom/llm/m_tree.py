"""A bulk-loaded M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

Vectors are augmented with one extra coordinate so that they all lie on a sphere, and queries are
padded with zero. Euclidean distance then decreases monotonically as the inner product increases,
and satisfies the triangle inequality.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

# Maximum number of routing entries per internal page.
FANOUT = 32
# Slack on the pruning bounds, relative to the vectors' scale, so rounding never prunes a tie.
PRUNING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. ``refs`` holds vector ids in a leaf and child page indices otherwise."""

    is_leaf: bool
    refs: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class SearchResult(NamedTuple):
    """The top matches for a query by descending score, and the number of inner products computed."""

    ids: np.ndarray
    scores: np.ndarray
    computed: int


class MTree(NamedTuple):
    """An index of integer vectors: its pages, root first, and the squared radius of the sphere."""

    pages: list[Page]
    sphere: float

    @classmethod
    def build(
        cls, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "MTree":
        """Partition the vectors by nearest routing object until every group fits in a leaf page."""
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        augmented = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages, queue = [], [(np.arange(len(ids)), None)]

        def compute_distances(members: np.ndarray, centre: int | None) -> np.ndarray:
            if centre is None:
                return np.zeros(len(members))
            return np.linalg.norm(augmented[members] - augmented[centre], axis=1)

        for members, parent in queue:
            is_leaf = len(members) <= leaf_size
            refs, radii = ids[members], np.zeros(len(members))
            if not is_leaf:
                groups = _split_node(
                    members,
                    augmented,
                    min(math.ceil(1.5 * len(members) / leaf_size), FANOUT),
                )
                refs = len(queue) + np.arange(len(groups))
                radii = np.array([compute_distances(*group).max() for group in groups])
                members = np.array([centre for _, centre in groups])
                queue += groups
            parent_distances = compute_distances(members, parent)
            pages.append(
                Page(
                    is_leaf,
                    refs,
                    copies[members],
                    vectors[members],
                    radii,
                    parent_distances,
                )
            )
        return cls(pages, float(squared_norms.max()))

    def search(
        self, query: np.ndarray, k: int, skipped_id: int | None = None
    ) -> SearchResult:
        """Find the top ``k`` vectors by best-first search on each page's distance lower bound."""
        scale = float(query @ query) + self.sphere
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        search_radius = math.inf
        min_score = np.iinfo(np.int64).min
        num_computed = 0
        heap = [(0.0, 0, 0.0)]
        while heap and heap[0][0] <= search_radius:
            _, page_idx, parent_distance = heapq.heappop(heap)
            page = self.pages[page_idx]
            # Prune entries using the stored parent distances before computing any inner products.
            (candidates,) = (
                abs(page.parent_distances - parent_distance)
                <= search_radius + page.radii
            ).nonzero()
            products = page.vectors.take(candidates, axis=0) @ query
            num_computed += len(candidates)
            if not page.is_leaf:
                distances = np.sqrt(np.maximum(scale - 2.0 * products, 0))
                lower_bounds = distances - page.radii[candidates]
                for entry in zip(
                    lower_bounds.tolist(),
                    page.refs[candidates].tolist(),
                    distances.tolist(),
                ):
                    heapq.heappush(heap, entry)
            elif len(candidates) and products.max() >= min_score:
                counts = page.copies[candidates].clip(max=k) * (
                    page.refs[candidates] != skipped_id
                )
                counts[products < min_score] = 0
                ids = np.append(ids, page.refs[candidates].repeat(counts))
                scores = np.append(scores, products.repeat(counts))
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    min_score = scores[-1]
                    search_radius = math.sqrt(
                        max(scale - 2.0 * min_score, 0)
                    ) + PRUNING_TOLERANCE * math.sqrt(scale)
        return SearchResult(ids, scores, num_computed)


def _split_node(
    members: np.ndarray, augmented: np.ndarray, num_groups: int
) -> list[tuple[np.ndarray, int]]:
    """Group members by nearest routing object, falling back to an even split if heavily skewed."""
    centres = members[:: math.ceil(len(members) / num_groups)]
    similarities = augmented[members] @ augmented[centres].T
    nearest = similarities.argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(members):
        groups = np.array_split(
            members[np.argsort(similarities[:, 0], kind="stable")], len(centres)
        )
        return [(group, group[0]) for group in groups]
    return [(members[nearest == idx], centres[idx]) for idx in np.unique(nearest)]
