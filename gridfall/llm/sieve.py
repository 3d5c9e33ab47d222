"""A size-bounded Bloom filter for dropping keys that are absent from a table before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter stored in a power-of-two number of 64-bit `words`.

    There are no false negatives. The false positive rate is about 5% and rises once the filter is
    capped at `MAX_WORDS`, which adds work but does not affect results.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Sieve":
        """Build a filter from the hashes in the `key` column."""
        num_words = min(1 << (df.count() // KEYS_PER_WORD).bit_length(), MAX_WORDS)
        word_idx = (
            F.shiftright("key", 6).bitwiseAND(num_words - 1).cast("int").alias("place")
        )
        bits = F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
        nonzero_words = df.groupBy(word_idx).agg(bits).toArrow()
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[(keys >> 6) & (len(self.words) - 1)]
        words >>= keys & 63
        return (words & 1).astype(bool)
