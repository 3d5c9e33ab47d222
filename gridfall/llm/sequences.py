"""Build training sequences of token ids using best-fit bin packing."""

from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridfall.llm.corpus import apply_text_udf
from gridfall.llm.packing import (
    SEQUENCE_CAPACITY,
    MAX_PIECES_PER_SOURCE,
    duplicate_cluster,
    pack,
)
from gridfall.operators.lineage import save_table

SEPARATOR = "<|endoftext|>"
MAX_TOKENIZER_BYTES = 1 << 26


def build_training_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    separator: str = SEPARATOR,
    capacity: int = SEQUENCE_CAPACITY,
    max_pieces_per_source: int = MAX_PIECES_PER_SOURCE,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`, `source`) and `pack` them into bins by token count.

    Returns one row per bin: its `bin_id`, up to `capacity` unpadded `tokens`, and its `pieces`,
    each with its `offset` in the bin, its `doc_id` and its `first_token` in that document.

    `tokenizer_file` is a `tokenizers` JSON file that is read on the driver and broadcast. Files
    over `MAX_TOKENIZER_BYTES` are rejected. Each text is encoded without truncation and followed by
    the `separator` token, so a null or empty text yields only that token. Special token strings
    within a text are encoded as plain text. Null and duplicate ids are packed like any others, ties
    are broken by row order, extra columns are ignored, and empty input returns no rows.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _Encoder(tokenizer_file, separator)
    )
    tokens = apply_text_udf(
        lambda texts: broadcast_encoder.value.encode(texts), "array<int>", "text"
    )
    tokenized_df = documents.select(
        "doc_id",
        "source",
        duplicate_cluster("text").alias("cluster"),
        tokens.alias("tokens"),
    )
    metadata_cols = {
        "serial": F.monotonically_increasing_id(),
        "n_tokens": F.array_size("tokens"),
    }
    tokenized_df = save_table(tokenized_df.withColumns(metadata_cols), "tokens")

    items_df = tokenized_df.select(
        F.col("serial").alias("doc_id"), "source", "cluster", "n_tokens"
    )
    assignments_df = pack(items_df, capacity, max_pieces_per_source).select(
        F.col("doc_id").alias("serial"), "first_token", "bin_id", "offset"
    )
    return _assemble_sequences(
        _pieces(tokenized_df, capacity).join(assignments_df, ["serial", "first_token"])
    )


class _Encoder:
    """Tokenizer wrapper serialized with its JSON definition, which each worker parses once."""

    def __init__(self, tokenizer_file: str, separator: str):
        path = Path(tokenizer_file)
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor.")
        self._definition = path.read_text(encoding="utf-8")
        self._separator = Tokenizer.from_str(self._definition).token_to_id(separator)
        if self._separator is None:
            raise ValueError(f"{path} has no token {separator!r}.")

    def encode(self, texts: pa.Array) -> pa.Array:
        token_ids = [
            [
                *self._tokenizer.encode(text, add_special_tokens=False).ids,
                self._separator,
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _pieces(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split tokens at the same offsets as `pack`, so no shuffled row exceeds the bin capacity."""
    starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity))
    pieces = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("first_token"),
            F.slice("tokens", start + 1, capacity).alias("tokens"),
        ),
    )
    return tokenized_df.select("serial", "doc_id", F.inline(pieces))


def _assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    piece = F.struct("offset", "doc_id", "first_token", "tokens")
    bins_df = pieces_df.groupBy("bin_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return bins_df.select(
        "bin_id",
        F.flatten("pieces.tokens").alias("tokens"),
        F.transform("pieces", lambda piece: piece.dropFields("tokens")).alias("pieces"),
    )
