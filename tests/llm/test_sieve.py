import numpy as np
import pyarrow as pa

from gridfall.llm.gram_tables import count_ngrams, extract_ngrams
from gridfall.llm.sieve import Sieve
from gridfall.llm.suffix_tree import token_stream
from gridfall.llm.words import mix64


def test_has_no_false_negatives_and_few_false_positives(spark):
    present_keys, absent_keys = np.split(mix64(np.arange(8000)), 2)
    keys_df = spark.createDataFrame(pa.table({"key": present_keys}))
    bloom_filter = Sieve.of(keys_df)
    assert (
        bloom_filter.passes(present_keys).all()
        and bloom_filter.passes(absent_keys).mean() < 0.08
    )
    assert not Sieve.of(keys_df.limit(0)).passes(present_keys).any()


def test_prunes_ngrams_with_rare_subgrams_before_shuffle(spark):
    texts = ["p a b c q", "r a b c s", "t b c u"]
    docs_df = spark.createDataFrame(pa.table({"text": texts}))
    bloom_filters = {2: Sieve.of(count_ngrams(docs_df, 2, buckets=2, least_count=2))}
    tokens = token_stream(pa.array(texts)).values
    assert len(extract_ngrams(tokens, 3)[0]) == 14
    assert extract_ngrams(tokens, 3, bloom_filters)[0].tolist() == [4, 11]
