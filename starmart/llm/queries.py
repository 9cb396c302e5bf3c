"""Jobs that run each operator on a folder of corpus tables, reducing large outputs to digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from starmart.llm.chat import render_conversations
from starmart.llm.decontamination import find_contamination
from starmart.llm.language import identify_languages, train_language_model
from starmart.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from starmart.llm.passages import remove_repeated_passages
from starmart.llm.piece_model import PieceModel, load_piece_model
from starmart.llm.pieces import round_trip_documents
from starmart.llm.pii import PII_TYPES, find_pii
from starmart.llm.quality import evaluate_documents
from starmart.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, evaluate_urls
from starmart.llm.warc import index_pages, read_warc, write_warc
from starmart.operators.stacking import create_literal_df
from starmart.sources.scratch import new_scratch_path

# URL filter rules for the crawl, as (verdict, host, path).
CRAWL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_corpus_tokenizer(folder: str | None = None) -> PieceModel:
    """Load the corpus tokenizer model from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return load_piece_model(
        Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that are a prefix of a longer one."""
    return render_conversations(read_table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, with matching items and locations."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("row")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each page's URL against ``CRAWL_RULES``. Pages matching no rule are allowed."""
    rules = create_literal_df(spark, CRAWL_RULES, RULE_SCHEMA)
    return evaluate_urls(read_table(spark, folder, "pages"), rules).drop("url")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip_documents(
        read_table(spark, folder, "documents"), load_corpus_tokenizer()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated passages of at least 50 words and its deduplicated text."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    has_repeat = (col("n_repeated_words") > 0).alias("has_repeat")
    return deduplicated.select(
        "doc_id", has_repeat, *deduplicated.drop("doc_id", "row").columns
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans. Per-kind counts and the digest exclude obfuscated PII."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document quality results. ``base_failed`` flags short or repetitive texts."""
    evaluated = evaluate_documents(read_table(spark, folder, "documents"))
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_words"]))
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failed_rules", "host", "host_failure_rate", "host_blocked"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    ).drop("row")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch folder, then read them back and index them."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_dir)
    return index_pages(read_warc(spark, warc_dir)).drop("path", "offset")
