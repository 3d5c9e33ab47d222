"""Score texts with a probabilistic suffix tree trained on the full corpus.

A text is tokenized into its words, with A to Z lowercased, plus one end token. The tree's root is
the add-one smoothed distribution over the full vocabulary and one unknown token. The vocabulary and
the tree grow with the corpus, so they are stored as tables. Only their hot (frequent) n-grams are
broadcast. The cold n-grams are looked up with joins, which therefore never see a hot key.

The hot and cold parts can be scored separately because a text's log probability is a sum over its
n-grams: each retained context adds its backoff weight, and each of its explicit successors replaces
that weight with its own log probability ratio.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.llm.corpus import bucket_count, map_chunks, select_texts
from gridfall.llm.gram_tables import (
    ROOT_CONTEXT_KEY,
    count_ngrams,
    iter_filtered_ngrams,
    sum_ngram_weights,
)
from gridfall.llm.sieve import Sieve
from gridfall.llm.suffix_tree import (
    DISCOUNT,
    PRIOR,
    START,
    Contexts,
    FrequentGrams,
    SuffixTree,
    joint_keys,
    token_stream,
)
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_with_metrics, save_table
from gridfall.session import HASH_JOIN_SETTINGS, shuffle_cleanup, session_settings
from gridfall.storage import WorkFolder

MAX_CONTEXT = 3
HOT_SHARE = 1e-6
MIN_COUNT = 3
MIN_DIVERGENCE = 1.0

_SUM_COLUMNS = ("known", "base", "lift")
# N-gram lengths share a pass as long as it shuffles no more keys than one unfiltered length would.
_KEYS_PER_TOKEN = 2 / 3


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree and a vocabulary (`key`, `count`) built from `tokens` training tokens.

    `tree` holds the hot n-grams. `cold` holds the weights of all other n-grams, keyed by length.
    `sieves` holds per-length filters that accept every n-gram seen at least `MIN_COUNT` times.
    """

    tree: SuffixTree
    cold: dict[tuple[int, ...], DataFrame]
    sieves: dict[int, Sieve]
    buckets: int
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_context: int = MAX_CONTEXT,
        hot_share: float = HOT_SHARE,
        min_divergence: float = MIN_DIVERGENCE,
    ) -> "LanguageModel":
        """Train on the full `text` of every row, with one exact counting pass per n-gram length.

        A context or context-successor pair must occur at least `MIN_COUNT` times, regardless of
        corpus size. N-grams that account for at least `hot_share` of all tokens are broadcast (at
        most 1 / `hot_share` per length); this does not affect the results. Duplicate rows are all
        counted. With no documents, every token is the unknown token and has probability 1.
        """
        spark = documents.sparkSession
        texts = select_texts(documents).select("text")
        num_buckets = bucket_count(texts)
        is_predicted = F.col("key") != START
        with (
            shuffle_cleanup(spark),
            session_settings(spark, HASH_JOIN_SETTINGS),
            WorkFolder(spark, "grams") as work_dir,
        ):
            unigram_counts, metrics = save_with_metrics(
                count_ngrams(texts, 1, num_buckets, least_count=1).select(
                    "key", "count"
                ),
                "vocabulary",
                tokens=F.sum(F.when(is_predicted, F.col("count"))),
                distinct=F.count_if(is_predicted),
            )
            num_tokens = metrics["tokens"] or 0
            vocab_size = metrics["distinct"]
            ngram_tables, filters = _find_frequent_ngrams(
                texts, max_context + 1, num_buckets, work_dir
            )
            levels = [_build_root_level(unigram_counts, num_tokens + vocab_size + 1)]
            for depth, ngrams in enumerate(ngram_tables, 1):
                levels.append(
                    save_table(
                        _smooth_probabilities(ngrams, levels[-1]),
                        f"level{depth}",
                        work_dir,
                    )
                )
            level_tables, contexts = [], None
            for depth in range(max_context, 0, -1):
                contexts = _prune_contexts(levels[depth], contexts, min_divergence)
                contexts = save_table(contexts, f"contexts{depth}", work_dir)
                level_tables.insert(0, (contexts, levels[depth]))
            hot_threshold = max(MIN_COUNT, math.ceil(hot_share * num_tokens))
            tree = _collect_hot_tree(unigram_counts, level_tables, hot_threshold)
            cold_weights = _cold_weights(unigram_counts, level_tables, hot_threshold)
        return cls(
            tree,
            cold_weights,
            filters,
            num_buckets,
            unigram_counts.where(is_predicted),
            num_tokens,
            vocab_size,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the log10 probability of the full `text` under the tree, and `base_score` is the
        same under the root (unigram) distribution. `n_known` counts the tokens seen in training. A
        null or empty text consists of only the end token. Rows with null or duplicate ids are
        preserved, extra columns are ignored, and empty input returns no rows.
        """
        spark = documents.sparkSession
        texts = select_texts(documents).withColumn(
            "serial", F.xxhash64("doc_id", "text")
        )
        model_bc = spark.sparkContext.broadcast((self.tree, self.sieves))
        num_buckets = max(self.buckets, bucket_count(texts))
        max_length = max(map(max, self.cold))
        metric_exprs = {
            name: F.zeroifnull(F.sum(name))
            for name in ("n_tokens", *_cold_count_columns(max_length))
        }
        with shuffle_cleanup(spark):
            hot_scores, metrics = save_with_metrics(
                _score_hot(texts, model_bc, max_length), "scores", **metric_exprs
            )
            partial_sums = hot_scores.select("serial", F.lit(1).alias("copies"))
            key_counts = [metrics[name] for name in _cold_count_columns(max_length)]
            for lengths, weights in _plan_lookup_passes(
                self.cold, key_counts, _KEYS_PER_TOKEN * metrics["n_tokens"]
            ):
                pass_sums = save_table(
                    _score_cold(texts, model_bc, lengths, weights, num_buckets), "sums"
                )
                partial_sums = partial_sums.unionByName(
                    pass_sums, allowMissingColumns=True
                )
        # Duplicate rows have the same `serial`, so divide the sums by the number of copies.
        per_row_sums = (
            F.zeroifnull(F.sum(name)) / F.sum("copies") for name in _SUM_COLUMNS
        )
        cold_scores = (
            partial_sums.groupBy("serial")
            .agg(*per_row_sums)
            .toDF("serial", *(f"cold_{n}" for n in _SUM_COLUMNS))
        )
        n_known, base_score, lift = (
            F.col(name) + F.col(f"cold_{name}") for name in _SUM_COLUMNS
        )
        base_score -= F.col("n_tokens") * math.log10(
            self.tokens + self.distinct_tokens + 1
        )
        return lookup_join(hot_scores, cold_scores, ["serial"]).select(
            "doc_id",
            "n_tokens",
            n_known.cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + lift).alias("score"),
        )


def _find_frequent_ngrams(
    texts: DataFrame, max_length: int, num_buckets: int, work_dir: str
) -> tuple[list[DataFrame], dict[int, Sieve]]:
    """Return n-grams reaching `MIN_COUNT` for each length from 2, and filters for all but the last."""
    tables, filters = [], {}
    for length in range(2, max_length + 1):
        filters_bc = texts.sparkSession.sparkContext.broadcast(filters)
        ngrams = count_ngrams(texts, length, num_buckets, MIN_COUNT, filters_bc)
        tables.append(save_table(ngrams, f"grams{length}", work_dir))
        filters_bc.destroy()
        if length < max_length:
            filters[length] = Sieve.of(tables[-1])
    return tables, filters


def _build_root_level(unigram_counts: DataFrame, denominator: int) -> DataFrame:
    """Represent unigrams as successors of the empty context, as input to `_smooth_probabilities`."""
    root_key = F.lit(ROOT_CONTEXT_KEY).cast("long")
    probability = (F.col("count") + 1) / denominator
    return unigram_counts.withColumns(
        {
            "context": root_key,
            "shorter": root_key,
            "token": F.col("key"),
            "probability": probability,
        }
    )


def _smooth_probabilities(ngrams: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Add each successor's smoothed `probability`, using the lower-order n-grams in `parent_level`.

    `total` is the context's count. `shorter` is the key of the same successor under the context's
    `parent`, and `inherited` is its probability under that parent.
    """
    contexts = parent_level.select("key", "count", "shorter").toDF(
        "context", "total", "parent"
    )
    parents = parent_level.select("context", "token", "key", "probability")
    parents = parents.toDF("parent", "token", "shorter", "inherited")
    joined = lookup_join(
        lookup_join(ngrams, contexts, ["context"]), parents, ["parent", "token"]
    )
    smoothed = (F.col("count") - DISCOUNT + PRIOR * F.col("inherited")) / (
        F.col("total") + PRIOR
    )
    return joined.withColumn("probability", smoothed)


def _prune_contexts(
    successors: DataFrame, child_contexts: DataFrame | None, min_divergence: float
) -> DataFrame:
    """Return each retained `context` of a level, with its `parent`, `total` and log10 `backoff`.

    A context is retained if its count times its Kullback-Leibler divergence from its parent
    exceeds `min_divergence` nats per explicit successor, or if it has a child in `child_contexts`.
    """
    prob = F.col("probability")
    parent_prob = F.col("inherited")
    backoff = (1 - F.sum(prob)) / (1 - F.sum(parent_prob))
    divergence = F.sum(prob * F.log(prob / parent_prob)) + (1 - F.sum(prob)) * F.log(
        backoff
    )
    candidates = successors.groupBy("context", "parent", "total").agg(
        F.log10(backoff).alias("backoff"),
        (F.col("total") * divergence > min_divergence * F.count("*")).alias("diverges"),
    )
    is_retained = F.col("diverges")
    if child_contexts is not None:
        child_counts = (
            child_contexts.groupBy("parent").count().toDF("context", "children")
        )
        candidates = candidates.join(child_counts, "context", "left")
        is_retained = is_retained | F.isnotnull("children")
    return candidates.where(is_retained).select("context", "parent", "total", "backoff")


def _collect_hot_tree(
    unigram_counts: DataFrame,
    level_tables: list[tuple[DataFrame, DataFrame]],
    hot_threshold: int,
) -> SuffixTree:
    """Collect the contexts and successors seen at least `hot_threshold` times into a suffix tree."""
    is_hot = F.col("count") >= hot_threshold
    rows = unigram_counts.where(is_hot).toArrow()
    hashes = rows["key"].to_numpy()
    ngrams = FrequentGrams().extended(hashes, rows["count"].to_numpy(), hashes)
    levels, lift = [], np.zeros(len(rows))
    for contexts, successors in level_tables:
        parent_index = pd.Index(hashes)
        hot_contexts = (
            contexts.where(F.col("total") >= hot_threshold)
            .select("context", "backoff")
            .toArrow()
        )
        positions = parent_index.get_indexer(hot_contexts["context"].to_numpy())
        retained = np.zeros(len(parent_index), bool)
        backoff = np.zeros(len(parent_index))
        retained[positions], backoff[positions] = (
            True,
            hot_contexts["backoff"].to_numpy(),
        )

        log_ratio = F.log10(F.col("probability") / F.col("inherited")).alias("ratio")
        rows = successors.where(is_hot).select(
            "key", "context", "shorter", "count", log_ratio
        )
        rows = rows.toArrow()
        context_ids, suffix_ids = (
            parent_index.get_indexer(rows[n].to_numpy()) for n in ("context", "shorter")
        )
        hashes = rows["key"].to_numpy()
        ngrams = ngrams.extended(
            joint_keys(context_ids, suffix_ids), rows["count"].to_numpy(), hashes
        )
        lift = lift[suffix_ids] + rows["ratio"].to_numpy()
        levels.append(Contexts(retained, backoff, lift))
    return SuffixTree(ngrams, tuple(levels))


def _cold_weights(
    unigram_counts: DataFrame,
    level_tables: list[tuple[DataFrame, DataFrame]],
    hot_threshold: int,
) -> dict[tuple[int, ...], DataFrame]:
    """Build tables of the weights that each occurrence of a cold `key` adds to a text's sums.

    Each table costs at most one pass over the texts. There are few unigrams, so they share a table
    with the bigrams.
    """
    is_cold = F.col("count") < hot_threshold
    cold_unigrams = unigram_counts.where(is_cold & (F.col("key") != START))
    tables = [
        cold_unigrams.selectExpr(
            "key", "1D AS known", "log10(count + 1) AS base", "0D AS lift"
        )
    ]
    # If `MIN_COUNT` already meets the hot threshold, the entire tree is hot.
    for contexts, successors in level_tables if hot_threshold > MIN_COUNT else ():
        backoffs = contexts.where(F.col("total") < hot_threshold).select(
            "context", "backoff"
        )
        tables[-1] = tables[-1].unionByName(backoffs.toDF("key", "lift"), True)
        cold_successors = lookup_join(
            successors.where(is_cold), contexts.drop("parent", "total"), ["context"]
        )
        tables.append(
            cold_successors.selectExpr(
                "key", "log10(probability / inherited) - backoff AS lift"
            )
        )
    passes = {(length,): table for length, table in enumerate(tables, 1)}
    if len(passes) > 1:
        passes[1, 2] = passes.pop((1,)).unionByName(passes.pop((2,)), True)
    return {
        lengths: save_table(weights.fillna(0), "weights")
        for lengths, weights in passes.items()
    }


def _plan_lookup_passes(
    cold_weights: dict[tuple[int, ...], DataFrame],
    key_counts: list[int],
    max_keys: float,
) -> list[tuple[tuple[int, ...], DataFrame]]:
    """Union weight tables into one pass while their per-length `key_counts` total at most `max_keys`."""
    passes = []
    for lengths in sorted(cold_weights, reverse=True):
        weights = cold_weights[lengths]
        if (
            passes
            and sum(key_counts[length - 1] for length in lengths + passes[-1][0])
            <= max_keys
        ):
            prev_lengths, prev_weights = passes.pop()
            lengths, weights = lengths + prev_lengths, weights.unionByName(
                prev_weights, True
            ).fillna(0)
        passes.append((lengths, weights))
    return passes


def _cold_count_columns(max_length: int) -> list[str]:
    """Return the names of the columns that count a text's cold n-gram lookups, one per length."""
    return [f"n_cold{length}" for length in range(1, max_length + 1)]


def _score_hot(texts: DataFrame, model_bc: Broadcast, max_length: int) -> DataFrame:
    def score_chunk(chunk: pa.RecordBatch) -> dict:
        (tree, filters), stream = model_bc.value, token_stream(chunk["text"])
        ids = tree.grams.ids(stream.values)
        rows = stream.rows
        filtered_ngrams = zip(
            _cold_count_columns(max_length),
            ids,
            iter_filtered_ngrams(stream.values, max_length, filters),
        )
        cold_ends = {
            name: ends[ngram_ids[ends] < 0]
            for name, ngram_ids, (ends, _) in filtered_ngrams
        }
        is_hot = (stream.values != START) & (ids[0] >= 0)
        weights = np.log10(tree.grams.counts[0][ids[0][is_hot]] + 1)
        return {
            "doc_id": chunk["doc_id"],
            "serial": chunk["serial"],
            "n_tokens": stream.sizes - 1,
            "known": np.bincount(rows[is_hot], minlength=len(stream)),
            "base": np.bincount(rows[is_hot], weights, len(stream)),
            "lift": np.bincount(rows, tree.lifts(ids), len(stream)),
            **{
                name: np.diff(np.searchsorted(ends, stream.offsets))
                for name, ends in cold_ends.items()
            },
        }

    schema = (
        "doc_id long, serial long, n_tokens long, known long, base double, lift double"
    )
    count_fields = (f"{name} long" for name in _cold_count_columns(max_length))
    return map_chunks(texts, score_chunk, ", ".join([schema, *count_fields]))


def _score_cold(
    texts: DataFrame,
    model_bc: Broadcast,
    lengths: tuple[int, ...],
    weights: DataFrame,
    num_buckets: int,
) -> DataFrame:
    def find_cold_ngrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (tree, filters), positions, keys = model_bc.value, [], []
        for length, (ends, hashes) in enumerate(
            iter_filtered_ngrams(tokens, max(lengths), filters), 1
        ):
            if length in lengths:
                cold_indices = np.flatnonzero(tree.grams.lacks(length, hashes))
                positions.append(ends[cold_indices])
                keys.append(hashes[cold_indices])
        return np.concatenate(positions), np.concatenate(keys)

    return sum_ngram_weights(
        texts.select("serial", "text"), find_cold_ngrams, weights, num_buckets
    )
