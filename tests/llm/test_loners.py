import random
from fractions import Fraction

from pyspark.sql import functions as F

from gridfall.llm.loners import find_singletons, build_shingle_probes
from tests.llm.corpora import reference_shingles, generate_text

THRESHOLD = Fraction(3, 4)


def test_duplicate_group_spanning_partitions_stays_chunked(spark):
    rng = random.Random(21)
    duplicate_text = generate_text(rng, 20)
    unique_text = generate_text(rng, 200)
    text_col = F.when(F.col("id") == 0, unique_text).otherwise(duplicate_text)
    docs_df = spark.range(0, 1200, 1, 12).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    chunk_sizes_df = (
        build_shingle_probes(docs_df, THRESHOLD, 5)
        .groupBy("chunk")
        .agg(F.sum(F.array_size("doc_ids")))
    )
    assert [id_count for _, id_count in chunk_sizes_df.collect()] == [100] * 12
    assert find_singletons(docs_df, THRESHOLD, 5).collect() == [
        (0, len(reference_shingles(unique_text)))
    ]
