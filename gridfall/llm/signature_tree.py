"""Signature trees for similarity joins over a bounded number of sets.

Each leaf represents one set. An internal node stores the bitwise OR of its children's bitmaps and
the range of their sizes, which together bound the overlap between sets from any two subtrees.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gridfall.llm.words import Lists

FAN_OUT = 4
_WORDS_PER_STEP = 1 << 18
_FIRST_CHILD, _SECOND_CHILD = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

# A batch of set pairs: left row indices, right row indices and intersection sizes.
Links = tuple[np.ndarray, np.ndarray, np.ndarray]


class Level(NamedTuple):
    """One tree level. The children of node i are the `FAN_OUT` nodes starting at i * `FAN_OUT`."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        child_offsets = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


class SignatureTree:
    """A tree over the sets indexed by `rows`, in that order. `levels[0]` holds the leaves."""

    def __init__(self, rows: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray):
        self.rows = rows
        self.levels = [Level(bitmaps[rows], sizes[rows], sizes[rows])]
        # Derive the height from the total set count so trees over any two subsets have equal height.
        while FAN_OUT ** (len(self.levels) - 1) < len(sizes):
            self.levels.append(self.levels[-1].parents())

    def links(self, other: "SignatureTree", threshold: Fraction) -> Iterator[Links]:
        """Yield similar pairs across both trees, pruning node pairs that cannot reach `threshold`."""
        batch_size = max(1, _WORDS_PER_STEP // self.levels[0].bitmaps.shape[1])
        stack = [(len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, left, right = stack.pop()
            left_level = self.levels[height]
            right_level = other.levels[height]
            popcounts = np.bitwise_count(
                left_level.bitmaps[left] & right_level.bitmaps[right]
            )
            max_overlap = np.minimum(
                popcounts.sum(axis=1, dtype=np.int64),
                np.minimum(left_level.largest[left], right_level.largest[right]),
            )
            min_union = (
                left_level.smallest[left] + right_level.smallest[right] - max_overlap
            )
            can_match = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            if height == 0:
                yield self.rows[left[can_match]], other.rows[
                    right[can_match]
                ], max_overlap[can_match]
                continue
            left, right = self._children(
                other, height - 1, left[can_match], right[can_match]
            )
            for i in range(0, len(left), batch_size):
                stack.append(
                    (height - 1, left[i : i + batch_size], right[i : i + batch_size])
                )

    def _children(
        self, other: "SignatureTree", height: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left = (left[:, None] * FAN_OUT + _FIRST_CHILD).ravel()
        right = (right[:, None] * FAN_OUT + _SECOND_CHILD).ravel()
        is_valid = left < len(self.levels[height].bitmaps)
        is_valid &= right < len(other.levels[height].bitmaps)
        if other is self:
            is_valid &= left <= right if height else left < right
        return left[is_valid], right[is_valid]


def find_similar_pairs(
    sets: Lists, threshold: Fraction, left_mask: np.ndarray | None = None
) -> Iterator[Links]:
    """Yield each pair of sets with a Jaccard similarity of at least `threshold` exactly once.

    Sets must be non-empty and sorted in ascending order. If `left_mask` is given, only pairs with
    one set inside the mask and one outside it are considered.
    """
    bitmaps, sizes = _build_bitmaps(sets), sets.sizes
    # Similar sets usually share their minimum hash, so sorting by it keeps node bitmaps sparse.
    order = np.lexsort((sizes, sets.values[sets.offsets[:-1]]))
    join_sides = (
        [order]
        if left_mask is None
        else [order[left_mask[order]], order[~left_mask[order]]]
    )
    if all(map(len, join_sides)):
        trees = [SignatureTree(rows, bitmaps, sizes) for rows in join_sides]
        yield from trees[0].links(trees[-1], threshold)


def find_component_roots(num_rows: int, edge_batches: Iterable[Links]) -> np.ndarray:
    """Return the minimum row index in each row's connected component, using union-find."""
    roots = np.arange(num_rows)
    for left, right, _ in edge_batches:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def _build_bitmaps(sets: Lists) -> np.ndarray:
    """Build bitmaps with one bit per token shared by multiple sets, so leaf overlaps are exact."""
    _, token_ids, set_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    num_words = is_shared.sum() // 64 + 1
    bit_indices = Lists((np.cumsum(is_shared) - 1)[token_ids], sets.offsets).where(
        is_shared[token_ids]
    )
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    masks = np.uint64(1) << (bit_indices.values & 63).astype(np.uint64)
    np.add.at(bitmaps, bit_indices.rows * num_words + (bit_indices.values >> 6), masks)
    return bitmaps.reshape(len(sets), num_words)
