"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder holds the Parquet tables `documents`, `labels` and `benchmark`. Every stage takes
(spark, docs, sf_dir), processes full texts of any length and returns no rows for empty input. Each
reads only the `documents` columns and drops any others; all but the last return the same schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.boilerplate import drop_boilerplate
from gridfall.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from gridfall.llm.decontamination import ContaminationDetector
from gridfall.llm.jaccard import JaccardJoin
from gridfall.llm.jobs import toxicity_model
from gridfall.llm.packing import pack_documents
from gridfall.operators.lineage import save_table
from gridfall.session import build_session
from gridfall.storage import discarding_work


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more under a toxicity model trained on `labels`.

    The score depends only on the text. Null and empty texts are kept, and duplicate rows are
    either all kept or all dropped.
    """
    return toxicity_model(spark, sf_dir).clean_documents(docs.select(*DOCUMENT_COLUMNS))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and update `n_chars`.

    Documents that contain only boilerplate are dropped. Null or blank input texts are unchanged.
    Null sources are grouped together, duplicate rows are counted separately, and lines exactly at
    the ratio threshold are kept.
    """
    cleaned = drop_boilerplate(docs.select(*DOCUMENT_COLUMNS))
    is_modified = F.col("dropped_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    retained_docs = cleaned.where(~is_modified | F.col("text").rlike(r"\S"))
    return retained_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per connected component of documents with similarity >= 0.75.

    Texts without words never match and are kept. Null ids sort last, and rows with the same id and
    text are deduplicated.
    """
    return JaccardJoin(docs.select(*DOCUMENT_COLUMNS)).one_per_component()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 10% of its characters edited.

    Matching depends only on the text. Null and empty texts are kept, and duplicate rows are either
    all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return ContaminationDetector(
        docs.select(*DOCUMENT_COLUMNS), benchmark
    ).clean_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a bin and an offset to each piece of every document, including duplicate rows.

    A null or empty text takes one token, and a null source never conflicts with another source.
    Ties between pieces of equal length are broken by ascending id.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    Tables are named after their stages and saved in `folder`, or in work folders if it is omitted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name, folder)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    with discarding_work():
        run(build_session(), arguments.data, arguments.output)


if __name__ == "__main__":
    main()
