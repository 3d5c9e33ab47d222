"""Build the graph of a skip-chain conditional random field (CRF) from candidate PII tokens.

A token is a word stripped of surrounding punctuation. Tokens with no uppercase letter, digit or `@`
are always treated as ordinary text and serve only as context. All other tokens are nodes. Chain
edges connect adjacent nodes that differ, and skip edges connect a node to the next identical or
similar node in its document. These matching nodes also form a group, in which every node receives
the anchor's message regardless of distance.
"""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

from gridfall.llm.skip_chain import Graph
from gridfall.llm.spans import Span
from gridfall.llm.words import combine_hashes, hash_spans, sizes_to_offsets, runs

KINDS = ("email", "ip", "card", "phone", "name")
# A node's label is 0 for ordinary text, otherwise its kind's index in KINDS plus one.
LABEL_COUNT = len(KINDS) + 1

_CAPITAL, _LETTER, _DIGIT, _SPACE, _OTHER = b"Aa9 ~"
# The character classes counted in a token's word shape, and the cap on each count.
_CHAR_COUNT_CAPS = {"A": 2, "9": 20, "@": 1, ".": 4, "-": 4}
_NUMBER_TAIL = 4
# Tokens within this distance already share context. Skip edges between them would only create
# short loops that double-count evidence.
_NEAR = 8


class Mentions:
    """The candidate nodes of a batch of texts. Positions are code point offsets across the batch."""

    def __init__(self, texts: Sequence[str]):
        self._bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._shapes, case_folded = (
            table.take(code_points) for table in _character_tables()
        )
        self._folded = case_folded.tobytes()

        starts, ends = runs(_is_in(self._shapes, b"Aa9"))
        word_ids = np.cumsum(self._shapes <= _SPACE, dtype=np.int32)[starts]
        first_runs = np.flatnonzero(np.diff(word_ids, prepend=-1))
        self._token_starts = starts[first_runs]
        self._head_ends = ends[first_runs]
        self._token_ends = ends[np.flatnonzero(np.diff(word_ids, append=-1))]

        trigger_positions = np.flatnonzero(_is_in(self._shapes, b"A9@"))
        token_indices = np.searchsorted(self._token_ends, trigger_positions, "right")
        in_token = (
            trigger_positions
            >= np.append(self._token_starts, len(code_points))[token_indices]
        )
        self._tokens = token_indices[in_token][
            np.diff(token_indices[in_token], prepend=-1) > 0
        ]
        self._starts, self._ends = (
            self._token_starts[self._tokens],
            self._token_ends[self._tokens],
        )
        self._rows = np.searchsorted(self._bounds, self._starts, "right") - 1

    def graph(self) -> Graph:
        """Build the graph. Edge types: space-separated, punctuation-separated, repeated, similar."""
        token_hashes = hash_spans(self._folded, self._starts, self._ends)
        chain_nodes = np.flatnonzero(
            self._continues() & (token_hashes != np.roll(token_hashes, 1))
        )
        after_space = self._is_tight(chain_nodes)
        stems = self._stems()
        skip_edges = self._skip_edges(stems)
        is_repeat = token_hashes[skip_edges[0]] == token_hashes[skip_edges[1]]
        chain_edges = np.array([chain_nodes - 1, chain_nodes])
        edges = (
            chain_edges[:, after_space],
            chain_edges[:, ~after_space],
            skip_edges[:, is_repeat],
            skip_edges[:, ~is_repeat],
        )
        return Graph(self._features(token_hashes), edges, stems)

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's ground-truth spans to node labels."""
        labels = np.zeros(len(self._starts), int)
        for text_offset, text_spans in zip(self._bounds, spans):
            for kind, start, end in text_spans:
                first_node = np.searchsorted(self._ends, text_offset + start, "right")
                labels[
                    first_node : np.searchsorted(self._starts, text_offset + end)
                ] = (KINDS.index(kind) + 1)
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert node labels to spans for each text, merging multi-token names and numbers."""
        spans_by_text: list[list[Span]] = [[] for _ in self._bounds[1:]]
        continues_label = self._continues() & (labels == np.roll(labels, 1))
        for node in np.flatnonzero(labels):
            kind = KINDS[labels[node] - 1]
            row = self._rows[node]
            start, end = self._starts[node], self._ends[node]
            if kind == "phone" and self._shapes[start - 1] in list(b"+("):
                start -= 1
            span = Span(
                kind, int(start - self._bounds[row]), int(end - self._bounds[row])
            )
            is_multi_token = kind == "name" or (kind == "card" and end - start < 13)
            can_merge = kind == "phone" or (is_multi_token and self._is_tight(node))
            if continues_label[node] and can_merge:
                span = span._replace(start=spans_by_text[row].pop().start)
            spans_by_text[row].append(span)
        return spans_by_text

    def _continues(self) -> np.ndarray:
        """Return a mask of the nodes that directly follow the previous node in the same text."""
        return (np.diff(self._tokens, prepend=-2) == 1) & (
            np.diff(self._rows, prepend=-1) == 0
        )

    def _is_tight(self, nodes: np.ndarray) -> np.ndarray:
        prev_ends = self._ends[nodes - 1]
        return (self._starts[nodes] == prev_ends + 1) & (
            self._shapes[prev_ends] == _SPACE
        )

    def _stems(self) -> np.ndarray:
        """Hash each node's similarity key: a word's first alphanumeric run or a number's last digits."""
        is_number = self._shapes[self._starts] == _DIGIT
        starts = np.where(
            is_number, np.maximum(self._starts, self._ends - _NUMBER_TAIL), self._starts
        )
        ends = np.where(is_number, self._ends, self._head_ends[self._tokens])
        return combine_hashes(hash_spans(self._folded, starts, ends), self._rows)

    def _skip_edges(self, stems: np.ndarray) -> np.ndarray:
        order = np.argsort(stems, kind="stable")
        matches = np.flatnonzero(
            (np.diff(stems[order]) == 0) & (np.diff(self._tokens[order]) > _NEAR)
        )
        return np.array([order[matches], order[matches + 1]])

    def _features(self, token_hashes: np.ndarray) -> np.ndarray:
        word_shapes = self._forms()
        is_adjacent = self._continues()
        first_char_class = self._shapes[self._starts].astype(np.int64)
        (prev2_hashes, _), (prev_hashes, separator), (next_hashes, _) = map(
            self._neighbours, (-2, -1, 1)
        )
        templates = (
            np.zeros_like(word_shapes),
            word_shapes,
            token_hashes,
            combine_hashes(
                combine_hashes(word_shapes, self._shapes[self._starts - 1]), separator
            ),
            combine_hashes(word_shapes, np.roll(word_shapes, 1) * is_adjacent),
            combine_hashes(word_shapes, np.roll(word_shapes * is_adjacent, -1)),
            combine_hashes(prev_hashes, first_char_class),
            combine_hashes(combine_hashes(prev2_hashes, prev_hashes), first_char_class),
            combine_hashes(next_hashes, first_char_class),
            2 * (token_hashes == prev_hashes) + (token_hashes == next_hashes),
        )
        return np.array(
            [
                combine_hashes(values, template_id)
                for template_id, values in enumerate(templates)
            ]
        )

    def _forms(self) -> np.ndarray:
        """Encode each node's word shape: its first and last character class and capped class counts."""
        counts = {}
        for char_class, cap in _CHAR_COUNT_CAPS.items():
            positions = np.flatnonzero(self._shapes == ord(char_class))
            class_counts = np.searchsorted(positions, self._ends) - np.searchsorted(
                positions, self._starts
            )
            counts[char_class] = np.minimum(class_counts, cap)
        word_shapes = (
            self._shapes[self._starts].astype(np.int64) << 8
            | self._shapes[self._ends - 1]
        )
        for class_counts in counts.values():
            word_shapes = word_shapes << 5 | class_counts
        return np.where(counts["@"] > 0, 1 + (counts["."] > 0), word_shapes)

    def _neighbours(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the token at `offset` and the character class after it; 0 outside the text."""
        tokens = np.clip(self._tokens + offset, 0, max(len(self._token_starts) - 1, 0))
        starts = self._token_starts[tokens]
        ends = self._token_ends[tokens]
        in_bounds = (tokens == self._tokens + offset) & (
            starts >= self._bounds[self._rows]
        )
        in_bounds &= starts < self._bounds[self._rows + 1]
        return (
            hash_spans(self._folded, starts, ends) * in_bounds,
            self._shapes[ends] * in_bounds,
        )


def _is_in(codes: np.ndarray, members: bytes) -> np.ndarray:
    return np.logical_or.reduce([codes == member for member in members])


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to a character class byte and to a case-folded byte."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_upper = np.strings.isupper(characters)
    char_classes = np.where(code_points < 128, code_points, _OTHER).astype(np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LETTER
    char_classes[is_upper] = _CAPITAL
    char_classes[np.strings.isdecimal(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters) & (code_points > 127)] = _SPACE
    lowered = code_points.copy()
    lowered[is_upper] = [ord(char.lower()[0]) for char in characters[is_upper].tolist()]
    return char_classes, np.where(lowered < 128, lowered, 128 | lowered % 127).astype(
        np.uint8
    )
