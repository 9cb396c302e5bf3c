"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.operators.stacking import create_literal_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row node count host path key rule verdict kept spans ids part said head seed words component
    bucket content payload page original address languages score contaminated whole _salt _slice
""".split()


def random_words(
    seed: int, length: int, syllables: str = "ka lo mi né su ta ri vo pe du"
) -> list[str]:
    """Generate random words, varied enough that short n-grams do not repeat by chance."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(length)
    ]


def text_of(*word_lists: list[str]) -> str:
    return " ".join(word for words in word_lists for word in words)


def table(spark, rows, schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_stored_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
