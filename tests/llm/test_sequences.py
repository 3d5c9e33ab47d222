from collections import Counter

import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from gridfall.llm.corpus import read_corpus_table
from gridfall.llm.sequences import SEPARATOR, build_training_sequences
from tests.llm.corpora import documents, make_edge_case_rows

EOS_TOKEN_ID = 256


@pytest.fixture(scope="module")
def tokenizer():
    """Build a tokenizer with one token per byte, plus the separator token."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    byte_tokenizer = Tokenizer(
        models.BPE({char: i for i, char in enumerate(alphabet)}, [])
    )
    byte_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    byte_tokenizer.decoder = decoders.ByteLevel()
    byte_tokenizer.add_special_tokens([SEPARATOR])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer, tmp_path_factory):
    """Save the tokenizer with truncation and padding enabled; the job must ignore both."""
    path = str(tmp_path_factory.mktemp("tokenizer") / "bytes.json")
    fixed_length_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    fixed_length_tokenizer.enable_truncation(20)
    fixed_length_tokenizer.enable_padding(length=20)
    fixed_length_tokenizer.save(path)
    return path


def extract_pieces(sequences):
    """Yield (doc_id, first_token, tokens) for each piece in the packed sequences."""
    for row in sequences:
        end_offsets = [*(piece.offset for piece in row.pieces[1:]), len(row.tokens)]
        for piece, end in zip(row.pieces, end_offsets):
            yield piece.doc_id, piece.first_token, tuple(row.tokens[piece.offset : end])


def test_sequences_decode_to_original_documents(
    spark, sample_dir, tokenizer, tokenizer_file
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    sequences = build_training_sequences(
        docs_df, tokenizer_file, capacity=4096
    ).collect()
    lengths = [len(row.tokens) for row in sequences]
    assert max(lengths) == 4096 and sum(lengths) / len(sequences) > 0.95 * 4096

    tokens_by_doc = {}
    for doc_id, _, piece in sorted(extract_pieces(sequences)):
        tokens_by_doc.setdefault(doc_id, []).extend(piece)
    decoded = {
        doc_id: tokenizer.decode(ids, False) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == {
        row.doc_id: (row.text or "") + SEPARATOR for row in docs_df.collect()
    }


def test_handles_edge_cases_and_empty_input(spark, tokenizer, tokenizer_file):
    rows = [*make_edge_case_rows(), (10, f"before {SEPARATOR} after")]
    sequences = build_training_sequences(
        documents(spark, rows), tokenizer_file, capacity=1000
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "").ids, EOS_TOKEN_ID)
        expected.update(
            (doc_id, i, ids[i : i + 1000]) for i in range(0, len(ids), 1000)
        )
    assert Counter(extract_pieces(sequences)) == expected
    assert sum(row.tokens.count(EOS_TOKEN_ID) for row in sequences) == len(rows)
    assert (
        build_training_sequences(documents(spark, []), tokenizer_file).collect() == []
    )


def test_rejects_unknown_separator(spark, tokenizer_file):
    with pytest.raises(ValueError, match="has no token"):
        build_training_sequences(documents(spark, []), tokenizer_file, separator="</s>")
