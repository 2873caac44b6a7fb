"""Convert raw documents to token ids: filter, deduplicate, decontaminate, encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT

``CORPUS`` is a folder with ``documents.parquet`` and ``benchmark.parquet``. Each stage's output
is materialized, so losing an executor never requires recomputing more than the current stage.

Every stage accepts arbitrary rows, including empty input, and ignores columns outside
``DOCUMENT_COLUMNS``. Texts are processed in full. Null text is treated as empty, so the first
stage drops it; nulls in other columns pass through. Duplicate rows are processed identically until
near-dedup keeps one of them, and ties between near-duplicates go to the smallest ``doc_id``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.decontamination import find_contamination
from wardhouse.llm.line_dedup import drop_repeated_lines
from wardhouse.llm.near_duplicates import drop_near_duplicates
from wardhouse.llm.quality import assess_quality
from wardhouse.llm.queries import compute_round_trip_digests, read_table
from wardhouse.session import build_session
from wardhouse.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return assess_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently repeated line in only one document. Documents left empty are retained."""
    return (
        drop_repeated_lines(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate class."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark."""
    flagged_docs = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_docs.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document and compute digests of its token ids and decoded text."""
    return compute_round_trip_digests(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final materialized output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("corpus")
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
