"""Approximate substring matching based on the pigeonhole principle.

A passage that allows k edits is split into k + 1 pieces, at least one of which must match exactly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import ahocorasick


class PassageSegment(NamedTuple):
    """Character range covering n consecutive pieces, with a budget of n - 1 edits."""

    start: int
    end: int
    edits: int


class PassageMatcher:
    """Match non-empty passages, allowing each `error_rate` edits per character, rounded down."""

    def __init__(self, passages: Sequence[str], error_rate: float):
        self._passages = passages
        self._budgets = [int(len(passage) * error_rate + 1e-9) for passage in passages]

    def search(self, text: str) -> dict[int, int]:
        """Map the index of each passage within its edit budget to its minimum distance in `text`."""
        distances: dict[int, int] = {}
        verified_at: dict[int, int] = {}
        for hit_end, postings in self._pieces.iter(text):
            for passage_idx, piece, piece_end in postings:
                offset = hit_end + 1 - piece_end
                budget = self._budgets[passage_idx]
                is_verified = (
                    passage_idx in verified_at
                    and abs(offset - verified_at[passage_idx]) <= budget
                )
                if is_verified or distances.get(passage_idx) == 0:
                    continue
                if not self._grows(passage_idx, piece, text, offset):
                    continue
                # Use twice the required margin so this check also covers the other pieces' hits.
                passage, verified_at[passage_idx] = self._passages[passage_idx], offset
                window = text[
                    max(0, offset - 2 * budget) : offset + len(passage) + 2 * budget
                ]
                distance = min_substring_distance(passage, window)
                if distance <= distances.get(passage_idx, budget):
                    distances[passage_idx] = distance
        return distances

    def _grows(self, passage_idx: int, piece: int, text: str, offset: int) -> bool:
        """Check that successively larger segments around a hit stay within their edit budgets.

        The pigeonhole principle applies recursively: if a segment is within budget, so is one of
        its halves. Every true match thus has a piece that passes, and false positives fail cheaply.
        """
        passage = self._passages[passage_idx]
        for start, end, max_edits in _enclosing_segments(
            len(passage), self._budgets[passage_idx] + 1, piece
        ):
            window = text[max(0, offset + start - max_edits) : offset + end + max_edits]
            if min_substring_distance(passage[start:end], window) > max_edits:
                return False
        return True

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        postings_by_piece = defaultdict(list)
        for passage_idx, (passage, budget) in enumerate(
            zip(self._passages, self._budgets)
        ):
            for piece in range(budget + 1):
                start, end, _ = _make_segment(
                    len(passage), budget + 1, piece, piece + 1
                )
                postings_by_piece[passage[start:end]].append((passage_idx, piece, end))
        automaton = ahocorasick.Automaton()
        for piece_text, postings in postings_by_piece.items():
            automaton.add_word(piece_text, postings)
        automaton.make_automaton()
        return automaton


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    return min(_end_distances(pattern, text), default=len(pattern))


def _end_distances(pattern: str, text: str) -> Iterator[int]:
    """Yield the edit distance at each end position where it decreases.

    Uses the bit-parallel algorithm of Myers (1999): two bit vectors hold the positive and negative
    vertical deltas of the current column of the edit distance matrix.
    """
    position_masks = _build_position_masks(pattern)
    last_row_mask = 1 << len(pattern) - 1
    all_rows_mask = 2 * last_row_mask - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    for character in text:
        match_or_neg = position_masks.get(character, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ all_rows_mask
        horiz_neg = diag_zero & vert_pos
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            yield distance
        horiz_pos <<= 1
        vert_neg = horiz_pos & diag_zero & all_rows_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos | diag_zero)) & all_rows_mask


@lru_cache(maxsize=1 << 14)
def _build_position_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def _make_segment(length: int, pieces: int, low: int, high: int) -> PassageSegment:
    return PassageSegment(
        low * length // pieces, high * length // pieces, high - low - 1
    )


@lru_cache(maxsize=1 << 14)
def _enclosing_segments(length: int, pieces: int, piece: int) -> list[PassageSegment]:
    """Return the passage's halves, quarters, etc. that strictly contain `piece`, shortest first."""
    low, high, segments = 0, pieces, []
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if piece < middle else (middle, high)
        segments.append(_make_segment(length, pieces, low, high))
    return segments[-2::-1]
