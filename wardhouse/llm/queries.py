"""Queries that run each operator on a full table in a corpus directory and reduce large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import byte_bpe
from wardhouse.llm.chat import format_chats
from wardhouse.llm.decontamination import find_contamination
from wardhouse.llm.html_extraction import extract_main_text
from wardhouse.llm.line_dedup import drop_repeated_lines
from wardhouse.llm.near_duplicates import near_duplicate_classes
from wardhouse.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from wardhouse.llm.quality import assess_quality
from wardhouse.llm.token_counts import count_tokens
from wardhouse.llm.token_files import read_token_files, write_token_files
from wardhouse.llm.vocabularies import vocabulary_path
from wardhouse.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_PIECES = "piece_bpe_32k.model"
END_ID = 1


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``conversations`` or ``benchmark``."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def compute_round_trip_digests(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Return each document's byte-level token count and the SHA-256 digests of its token IDs and decoded text."""
    ranks_path = vocabulary_path(BYTE_RANKS)
    digests = byte_bpe.round_trip_digests(
        F.col("token_ids"), ranks_path, with_ids
    ).alias("checked")
    return (
        byte_bpe.encode(docs, ranks_path)
        .select("doc_id", digests)
        .selectExpr("doc_id", "inline(array(checked))")
    )


def byte_bpe_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return compute_round_trip_digests(
        read_table(spark, corpus_dir, "documents"), with_ids=False
    )


def maximal_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render the logged conversations that are not a prefix of another, with trained spans formatted as ``start:end``."""
    spans = F.array_join(
        F.transform(
            "trained_spans", lambda span: F.concat_ws(":", span.start, span.end)
        ),
        ",",
    )
    return format_chats(read_table(spark, corpus_dir, "conversations")).withColumn(
        "trained_spans", spans
    )


def token_file_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to scratch space as range-coded token files, then read them back and checksum the token IDs."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        path,
        vocabulary_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its deduplicated text."""
    return drop_repeated_lines(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(read_table(spark, corpus_dir, "documents"))
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "covered_chars"
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, corpus_dir, "documents"))


def word_piece_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words and greedy word-piece tokens."""
    token_counts = count_tokens(
        read_table(spark, corpus_dir, "documents"), vocabulary_path(WORD_PIECES)
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def personal_data_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""
    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("personal_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
