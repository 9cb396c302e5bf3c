"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, even those that pass are likely to be low quality.
Raw failure rates are unreliable for small hosts, so each rate is shrunk towards a beta prior
fitted to all hosts (empirical Bayes smoothing).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sqrt,
    trim,
    var_pop,
    when,
)

from starmart.llm.documents import (
    extract_doc_id,
    keyed_texts,
    map_batches,
    filter_by_row_keys,
)
from starmart.llm.words import WHITESPACE, Words, combine, coverage_mask, window_hashes
from starmart.operators.lookups import lookup
from starmart.sources.scratch import materialize_to_parquet

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3

# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0

_METRICS_SCHEMA = (
    "row binary, host string, n_words long, word_chars long, n_symbols long, n_lines long, "
    "n_dup_lines long, n_repeat_words long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        max_repeat_percent: Maximum percentage of words in trigrams repeated within the text.
        max_symbol_percent: Maximum number of markup symbols per hundred words.
        max_dup_line_percent: Maximum percentage of non-blank lines that duplicate an earlier line.
        word_length: Minimum and maximum mean word length.
        max_host_failure: A host is blocked if its smoothed failure rate exceeds this and is more
            than ``host_deviations`` posterior standard deviations above the mean across hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    word_length: tuple[int, int] = (2, 20)
    max_host_failure: float = 0.5
    host_deviations: float = 2.0

    def failures(self) -> Column:
        """Build an array column of failed rule names from a document's metric columns."""
        n_words, (min_length, max_length) = col("n_words"), self.word_length
        conditions = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": (
                100 * col("n_dup_lines") > self.max_dup_line_percent * col("n_lines")
            ),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return array_compact(
            array(*(when(cond, name) for name, cond in conditions.items()))
        )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each document's quality metrics, ``failed_rules``, host status and ``kept`` flag.

    A document is kept if it passes every rule and its host is not blocked. ``source_col`` names the
    column containing a hostname or URL.

    Every input row produces one output row and counts once towards its host, including duplicates
    and rows with a null id. Null text is treated as empty and fails as too short. Texts are not
    truncated. A document without a source has no host and is evaluated on its text alone. Other
    columns are ignored, and empty input returns an empty result.
    """
    texts = keyed_texts(
        docs, _extract_host(docs[source_col].cast("string")).alias("host")
    )
    metrics = materialize_to_parquet(
        map_batches(texts, _compute_metrics, _METRICS_SCHEMA)
    )
    metrics = metrics.withColumn("failed_rules", rules.failures())
    evaluated = lookup(metrics, evaluate_hosts(metrics, rules), "host", spread_by="row")
    is_blocked = coalesce("host_blocked", lit(False))
    return evaluated.select(
        extract_doc_id("row").alias("doc_id"),
        *metrics.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        ((size("failed_rules") == 0) & ~is_blocked).alias("kept"),
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, preserving all columns."""
    rejected = evaluate_documents(docs, rules, source_col).where(~col("kept"))
    return filter_by_row_keys(docs, rejected.select("row"), "left_anti")


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed rate and a blocked flag."""
    hosts = materialize_to_parquet(
        metrics.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(hosts)
    posterior_strength = col("host_documents") + prior_strength
    rate = (col("host_failures") + prior_mean * prior_strength) / posterior_strength
    margin = rules.host_deviations * sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_blocked = (rate > rules.max_host_failure) & (rate - margin > prior_mean)
    return hosts.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the failure rate prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior.
    """
    rate = col("host_failures") / col("host_documents")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("host_documents")))
    mean, variance, mean_inverse_size = moments.first()
    if not variance:
        return mean or 0.0, _STRONGEST_PRIOR
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_size
    if excess_variance <= 0:
        return mean, _STRONGEST_PRIOR
    strength = max_variance * (1 - mean_inverse_size) / excess_variance - 1
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _extract_host(source: Column) -> Column:
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(trim(regexp_extract(lower(source), pattern, 1)), lit(""))


def _compute_metrics(batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    return {
        "row": batch["row"],
        "host": batch["host"],
        "n_words": words.counts,
        "word_chars": [
            len(t.translate(None, WHITESPACE + _CONTINUATION_BYTES)) for t in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.count_per_text(_in_repeated_window(words)),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    windows = window_hashes(words.hashes(), range(_REPEAT_WINDOW))
    keys = combine([words.owners().view(np.uint64), windows])[starts]
    repeated = starts[pd.Index(keys).duplicated(keep=False)]
    return coverage_mask(repeated, repeated + _REPEAT_WINDOW, len(words))
