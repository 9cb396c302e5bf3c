"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a Spark session, the previous stage's output, and the corpus table directory.
Every stage but the last returns only the columns of ``documents``. Empty input produces empty
output, and texts are never truncated.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.pieces import round_trip_documents
from starmart.llm.pii import redact_pii
from starmart.llm.quality import drop_low_quality_documents
from starmart.llm.queries import load_corpus_tokenizer, read_table
from starmart.session import session_builder
from starmart.sources.scratch import materialize_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked host.

    Null and empty texts are dropped. Duplicates and nulls in other columns are not filtered.
    """
    return drop_low_quality_documents(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps the row with the lowest id, nulls last. A text with no words is its own group.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Keep all others, including empty texts."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Keep all rows, including null texts."""
    redacted = redact_pii(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and the SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens.
    """
    return round_trip_documents(docs, load_corpus_tokenizer()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.folder).write.parquet(
        arguments.output
    )
