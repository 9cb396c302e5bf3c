"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over byte n-grams, which assigns every word a
likelihood. A document is modelled as a mixture that draws each word from one of its languages, and
expectation-maximisation (EM) estimates the mixture weights. Adding languages always improves the
fit, so the language set is selected by penalised likelihood.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from starmart.llm.documents import (
    BATCH_BYTES,
    BroadcastModel,
    bounded_batches,
    map_batches,
    sanitized_text,
)
from starmart.llm.words import (
    HASH_MULTIPLIER,
    NOT_LETTERS,
    Words,
    to_byte_buffers,
    cumulative_offsets,
)
from starmart.sources.scratch import materialize_to_parquet

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256

# Interpolation weight of the all-language background distribution in each language's n-gram model.
_SMOOTHING = 0.01
# Floor on a word's relative likelihood in any language, since it may be a name or a loanword.
_LOANWORD_PROBABILITY = 1e-3
_EM_STEPS = 12

_RESULT_SCHEMA = "doc_id long, languages array<struct<lang:string,share:double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of 131,072 hashed n-gram buckets for each of up to 256 languages."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams per ``lang`` over the full text of every document.

    Rows with a null ``lang`` or no letters are ignored, as are other columns. Rows are not
    deduplicated. Empty input produces a model with no languages.
    """
    texts = labelled_docs.select(
        labelled_docs["lang"].cast("string"),
        sanitized_text(labelled_docs).alias("text"),
    )
    texts = texts.filter(col("lang").isNotNull())
    if texts.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, bucket long, count double"
    )
    totals = materialize_to_parquet(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    ).toArrow()

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    if languages:
        lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (lang_probs.sum(axis=0) + 1 / _NUM_BUCKETS) / (
        len(languages) + 1
    )
    smoothed_probs = (1 - _SMOOTHING) * lang_probs + _SMOOTHING * background_probs
    return LanguageModel(tuple(languages), np.log(smoothed_probs).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Predict each document's ``languages`` and their word shares, in descending order of share.

    The top language and its share are also returned as ``lang_pred`` and ``score``. Predictions
    use only the text, without truncation.

    Returns one row per input row, even if ``doc_id`` is null or duplicated. Null texts and texts
    with no letters are labelled ``und`` with score 0, as is every text if the model has no
    languages. Ties are broken alphabetically. Other columns are ignored, and empty input produces
    an empty result.

    Args:
        penalty: Each additional language must increase the log likelihood by more than this value
            times the log of the word count.
    """
    texts = docs.select(docs["doc_id"].cast("long"), sanitized_text(docs).alias("text"))
    predict = partial(_predict_batch, BroadcastModel(docs.sparkSession, model), penalty)
    split_batches = partial(
        bounded_batches, limit=16 * BATCH_BYTES // max(len(model.languages), 8)
    )
    top_language = get("languages", 0)
    return map_batches(texts, predict, _RESULT_SCHEMA, split_batches).select(
        "doc_id",
        coalesce(top_language["lang"], lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(top_language["share"], lit(0.0)).alias("score"),
        "languages",
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(texts, NOT_LETTERS).folded("NFD", r"^\PL+|[^\pL\pM]+")


def _iter_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's word index and hash bucket in chunks. Words are padded with spaces."""
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(" ", vocabulary, " ", "")
    )
    word_ids = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    for start, order in product(range(0, len(data), BATCH_BYTES), _NGRAM_ORDERS):
        end_word_ids = word_ids[start + order - 1 :][:BATCH_BYTES]
        packed = np.zeros(len(end_word_ids), np.uint64)
        for shift in range(order):
            packed = packed << 8 | data[start + shift :][: len(end_word_ids)]
        within_word = np.flatnonzero(
            word_ids[start:][: len(end_word_ids)] == end_word_ids
        )
        yield end_word_ids[within_word], (
            packed[within_word] * HASH_MULTIPLIER >> (64 - _BUCKET_BITS)
        ).view(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS))
    for batch in bounded_batches(batches, limit=2 * BATCH_BYTES):
        for lang in batch["lang"].unique():
            words = _tokenize(batch["text"].filter(pc.equal(batch["lang"], lang)))
            term_freqs = np.bincount(words.codes, minlength=len(words.vocabulary))
            for word_ids, buckets in _iter_ngrams(words.vocabulary):
                totals[lang.as_py()] += np.bincount(
                    buckets, term_freqs[word_ids], _NUM_BUCKETS
                )
    for lang, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(lang, len(nonzero)),
            "bucket": nonzero,
            "count": counts[nonzero],
        }
        yield pa.record_batch(columns)


@dataclass(frozen=True)
class _Evidence:
    """Likelihoods and frequencies of each text's distinct words. Excludes texts with no words.

    Attributes:
        likelihoods: Likelihood per language and word, relative to the word's most likely language.
        uses: Frequency of each word within its text.
        sizes: Number of distinct words in each text.
    """

    likelihoods: np.ndarray
    uses: np.ndarray
    sizes: np.ndarray

    def of(self, text_mask: np.ndarray) -> "_Evidence":
        word_indices = np.flatnonzero(np.repeat(text_mask, self.sizes))
        return _Evidence(
            self.likelihoods.take(word_indices, axis=1),
            self.uses[word_indices],
            self.sizes[text_mask],
        )

    def total(self, values: np.ndarray | float) -> np.ndarray:
        return np.add.reduceat(
            values * self.uses, cumulative_offsets(self.sizes)[:-1], axis=-1
        )

    def fit(self, lang_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return the shares and log likelihoods."""
        shares = (lang_mask / lang_mask.sum(axis=0)).astype(np.float32)
        word_counts = self.total(1)
        for _ in range(_EM_STEPS):
            joint = self.likelihoods * np.repeat(shares, self.sizes, axis=1)
            marginal = joint.sum(axis=0)
            shares = self.total(joint / marginal) / word_counts
        return shares, self.total(np.log(marginal))


def _compute_evidence(model: LanguageModel, words: Words) -> _Evidence:
    vocab_size = len(words.vocabulary)
    scores = np.zeros((len(model.languages), vocab_size))
    for word_ids, buckets in _iter_ngrams(words.vocabulary):
        for lang_scores, log_probs in zip(scores, model.log_probabilities):
            lang_scores += np.bincount(word_ids, log_probs[buckets], vocab_size)
    # N-grams of different orders cover the same letters, so average their log likelihoods.
    likelihoods = (
        np.exp((scores - scores.max(axis=0)) / len(_NGRAM_ORDERS), dtype=np.float32)
        + _LOANWORD_PROBABILITY
    )
    text_word_keys, term_freqs = np.unique(
        words.owners() * vocab_size + words.codes, return_counts=True
    )
    text_indices, codes = np.divmod(text_word_keys, vocab_size)
    sizes = np.bincount(text_indices)
    return _Evidence(
        likelihoods.take(codes, axis=1), term_freqs.astype(np.float32), sizes[sizes > 0]
    )


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Return each text's shares under the language set with the highest penalised likelihood.

    Forward selection starts from the best single language and adds others in order of their shares
    in a fit over all languages. That fit also gives an upper bound on the likelihood, so the search
    stops early once no larger set can offset its penalty.
    """
    single_lang_scores = evidence.total(np.log(evidence.likelihoods))
    top_lang_mask = np.arange(len(single_lang_scores))[
        :, None
    ] == single_lang_scores.argmax(axis=0)
    shares = top_lang_mask.astype(float)
    best_scores = single_lang_scores.max(axis=0)
    full_fit_shares, upper_bound = evidence.fit(np.ones_like(top_lang_mask))
    ranks = np.argsort(
        -(full_fit_shares + top_lang_mask), axis=0, kind="stable"
    ).argsort(axis=0)
    penalty_per_lang = penalty * np.log1p(evidence.total(1))
    for num_extra in range(1, len(single_lang_scores)):
        can_improve = upper_bound - num_extra * penalty_per_lang > best_scores
        if not can_improve.any():
            break
        new_shares, log_likelihood = evidence.of(can_improve).fit(
            ranks[:, can_improve] <= num_extra
        )
        new_scores = log_likelihood - num_extra * penalty_per_lang[can_improve]
        improved = new_scores > best_scores[can_improve]
        text_indices = np.flatnonzero(can_improve)[improved]
        shares[:, text_indices], best_scores[text_indices] = (
            new_shares[:, improved],
            new_scores[improved],
        )
    return shares / shares.sum(axis=0)


def _predict_batch(
    broadcast_model: BroadcastModel, penalty: float, batch: pa.RecordBatch
) -> dict:
    model = broadcast_model.value
    words = _tokenize(batch["text"])
    shares = np.zeros((len(batch), len(model.languages)))
    if model.languages and len(words):
        shares[words.counts > 0] = _select_languages(
            _compute_evidence(model, words), penalty
        ).T.round(4)
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    detected = shares > 0
    lang_codes = pa.array(model.languages, pa.string()).take(order[detected])
    entries = pa.StructArray.from_arrays(
        [lang_codes, shares[detected]], ["lang", "share"]
    )
    return {
        "doc_id": batch["doc_id"],
        "languages": pa.ListArray.from_arrays(
            cumulative_offsets(detected.sum(axis=1)), entries
        ),
    }
