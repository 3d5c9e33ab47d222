"""A word-level probabilistic suffix tree, based on Ron, Singer and Tishby (1996).

Each node represents a context of preceding tokens. Its parent is that context without its oldest
token, and the root is the empty context. A node stores its frequent successors and backs off for
all other tokens, distributing the remaining probability mass in proportion to the parent's.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from gridfall.llm.words import Lists, split_words

# Sentinels used in place of word hashes. START only appears as context; END is predicted like a word.
START, END = -1, -2
# Smoothing: subtract DISCOUNT from each stored count and weight the parent by PRIOR pseudo-counts.
DISCOUNT = 0.9
PRIOR = 8.0

_ID_BITS = 32


def token_stream(texts: pa.Array) -> Lists:
    """Return each text's word hashes, wrapped in START and END tokens."""
    words = split_words(texts).hashes()
    offsets = words.offsets + 2 * np.arange(len(words) + 1)
    tokens = np.full(offsets[-1], END, np.int64)
    tokens[offsets[:-1]] = START
    tokens[np.arange(len(words.values)) + 2 * words.rows + 1] = words.values
    return Lists(tokens, offsets)


@dataclass(frozen=True)
class FrequentGrams:
    """Frequent n-grams and their counts. Entry n - 1 of each field holds the n-grams of length n.

    An n-gram's id is its array index, and a unigram's key is its hash. A longer n-gram can only be
    frequent if its (n - 1)-token prefix and suffix both are, so its key packs those two ids.
    `hashes` holds the keys of the same n-grams in `gram_tables`.
    """

    keys: tuple[np.ndarray, ...] = ()
    counts: tuple[np.ndarray, ...] = ()
    hashes: tuple[np.ndarray, ...] = ()

    def extended(
        self, keys: np.ndarray, counts: np.ndarray, hashes: np.ndarray
    ) -> "FrequentGrams":
        return FrequentGrams(
            (*self.keys, keys), (*self.counts, counts), (*self.hashes, hashes)
        )

    def lacks(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the infrequent n-grams of `length`, without looking up shorter ones."""
        return self._hash_indexes[length - 1].get_indexer(hashes) < 0

    def ids(self, tokens: np.ndarray) -> list[np.ndarray]:
        """Return, for each length, the id of the n-gram ending at each token, or -1 if absent."""
        ngram_ids = [self._indexes[0].get_indexer(tokens)]
        for index in self._indexes[1:]:
            positions, keys = _extend_ngrams(ngram_ids[-1], tokens)
            ngram_ids.append(np.full(len(tokens), -1))
            ngram_ids[-1][positions] = index.get_indexer(keys)
        return ngram_ids

    @cached_property
    def _indexes(self) -> list[pd.Index]:
        return [pd.Index(keys) for keys in self.keys]

    @cached_property
    def _hash_indexes(self) -> list[pd.Index]:
        return [pd.Index(hashes) for hashes in self.hashes]


@dataclass(frozen=True)
class Contexts:
    """Contexts of one length. `lift` is indexed by successor n-gram, the other fields by context.

    `lift` is the log10 ratio of a successor's probability to its probability at the root. `backoff`
    is the log10 weight applied to the parent's probability for tokens not stored as successors.
    """

    retained: np.ndarray
    backoff: np.ndarray
    lift: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """The in-memory part of a suffix tree, consisting of its frequent n-grams."""

    grams: FrequentGrams
    levels: tuple[Contexts, ...]

    def lifts(self, ngram_ids: list[np.ndarray]) -> np.ndarray:
        """Return the log10 ratio of each token's probability in its context to that at the root.

        The context is the longest retained suffix of the preceding tokens. Traversal from the root
        is vectorized over all tokens, and each token stops at its longest matching context.
        """
        lifts = np.zeros(len(ngram_ids[0]))
        positions = np.arange(1, len(lifts))
        for level, context_ids, successor_ids in zip(
            self.levels, ngram_ids, ngram_ids[1:]
        ):
            positions = positions[context_ids[positions - 1] >= 0]
            positions = positions[level.retained[context_ids[positions - 1]]]
            lifts[positions] += level.backoff[context_ids[positions - 1]]
            matched_positions = positions[successor_ids[positions] >= 0]
            lifts[matched_positions] = level.lift[successor_ids[matched_positions]]
        return lifts


def joint_keys(prefix_ids: np.ndarray, suffix_ids: np.ndarray) -> np.ndarray:
    """Pack the ids of each n-gram's (n - 1)-token prefix and suffix into a composite key."""
    return prefix_ids << _ID_BITS | suffix_ids


def _extend_ngrams(
    ngram_ids: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return end positions and composite keys for consecutive frequent n-grams within a text."""
    positions = (
        np.flatnonzero(
            (ngram_ids[:-1] >= 0) & (ngram_ids[1:] >= 0) & (tokens[1:] != START)
        )
        + 1
    )
    return positions, joint_keys(ngram_ids[positions - 1], ngram_ids[positions])
