"""Find and remove repeated passages in a corpus using a sparse suffix array.

A *window* is a sequence of ``min_words`` words. Its *minimiser* is the shorter n-gram within it
that has the lowest hash. Equal windows have the same minimiser at the same offset, so it is enough
to sample the suffixes that start with one, about one in eighteen. That n-gram is the suffix's
*prefix*, and its hash is stored in the ``head`` column. The suffixes are sorted, adjacent ones are
compared, and matches are extended in both directions until they cover a window.

Three optimisations reduce shuffle size and partition skew:

- A suffix with a unique prefix cannot match another, so its words are never shuffled.
- Suffixes are truncated at the end of their last window, and duplicates are aggregated before the
  shuffle. Only first occurrences are joined back; all others are repeats.
- For a very common prefix, each window becomes its own suffix, partitioned by its full hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, struct

from starmart.llm.documents import extract_doc_id, iter_chunks, keyed_texts, map_batches
from starmart.llm.words import (
    Words,
    combine,
    coverage_mask,
    from_byte_buffers,
    fingerprints,
    to_byte_buffers,
    window_hashes,
)

_MAX_REACH = 34
_MAX_COMMON_PREFIXES = 1_000_000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

_PREFIXES_SCHEMA = "head long, row binary, start int, stop int"
_SUFFIXES_SCHEMA = "head long, after binary, before binary, row binary, position int"
_FIRST_OCCURRENCES_SCHEMA = "row binary, origin int, first long, only long"
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_RESULT_SCHEMA = (
    "row binary, n_words long, n_repeated_words long, n_removed_words long, "
    f"repeated_spans {_SPANS_TYPE}, removed_spans {_SPANS_TYPE}, text string"
)


@dataclass(frozen=True)
class _Suffixes:
    """The sampled suffixes of a batch. Each covers the windows starting in ``[start, stop)``."""

    heads: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class _SuffixSampler:
    window: int
    common_heads: Broadcast | None = None

    @property
    def reach(self) -> int:
        """The number of words in a window, excluding its minimiser."""
        return min(self.window * 7 // 10, _MAX_REACH)

    def retain(self, words: Words, hashes: np.ndarray) -> _Suffixes:
        ngram_hashes = window_hashes(hashes, range(self.window - self.reach))
        # Store the position in the low 32 bits so that ties resolve to the leftmost n-gram.
        minima = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        starts = words.window_starts(self.window)
        positions = (minima[starts] & _LOW_32_BITS_MASK).view(np.int64)
        prefixes = ngram_hashes[positions].view(np.int64)
        if self.common_heads and len(hot_keys := self.common_heads.value):
            is_hot = (
                hot_keys.take(hot_keys.searchsorted(prefixes), mode="clip") == prefixes
            )
            positions[is_hot] = hot_starts = starts[is_hot]
            prefixes[is_hot] = combine(
                hashes[hot_starts + i] for i in range(self.window)
            ).view(np.int64)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (positions[1:] != positions[:-1]) | (
            prefixes[1:] != prefixes[:-1]
        )
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        return _Suffixes(
            prefixes[first], positions[first], starts[first], starts[last] + 1
        )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, common_head: int = 1000
) -> DataFrame:
    """Return each document's repeated passages and its ``text`` with later occurrences removed.

    A word is *repeated* if it is in a window of ``min_words`` words that occurs more than once,
    within or across documents. It is *removed* if that window also occurs under a lower ``doc_id``
    or earlier in the same text. Words are split on ASCII whitespace and compared by hash, including
    case and punctuation. Spans are code point offsets with exclusive ends.

    Returns one row per input row. Null text is treated as empty, texts are not truncated, and null
    ids sort last. Rows with the same id are ordered by text hash. Rows with the same id and text
    count as repeats of each other and get identical output. Other columns are ignored, and empty
    input returns an empty result.

    Args:
        common_head: Skew threshold. Prefixes with more suffixes than this are split across
            partitions. Does not affect the result.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    texts = keyed_texts(docs)
    sampler = _with_common_prefixes(texts, _SuffixSampler(min_words), common_head)

    unmatched = (
        map_batches(texts, partial(_extract_prefixes, sampler), _PREFIXES_SCHEMA)
        .groupBy("head")
        .agg(
            count("*").alias("copies"),
            *(F.min(c).alias(c) for c in ("row", "start", "stop")),
        )
        .filter(col("copies") == 1)
        .groupBy("row")
        .agg(collect_list(struct("start", "stop")).alias("unmatched"))
    )
    texts = texts.join(unmatched, "row", "left")

    suffix_array = (
        map_batches(texts, partial(_extract_suffixes, sampler), _SUFFIXES_SCHEMA)
        .groupBy("head", "after", "before")
        .agg(
            count("*").alias("copies"), F.min(struct("row", "position")).alias("first")
        )
        .select("head", "after", "before", "copies", "first.*")
        .repartition("head")
        .sortWithinPartitions("head", "after")
    )
    first_occurrences = (
        map_batches(
            suffix_array,
            _extend_matches,
            _FIRST_OCCURRENCES_SCHEMA,
            cut=_rebatch_by_prefix,
        )
        .groupBy("row")
        .agg(collect_list(struct("origin", "first", "only")).alias("firsts"))
    )
    deduplicated = map_batches(
        texts.join(first_occurrences, "row", "left"),
        partial(_cut, min_words),
        _RESULT_SCHEMA,
    )
    return deduplicated.select(extract_doc_id("row").alias("doc_id"), "*")


def _with_common_prefixes(
    texts: DataFrame, sampler: _SuffixSampler, limit: int
) -> _SuffixSampler:
    """Return a sampler with a broadcast list of the prefixes occurring more than ``limit`` times.

    The list is capped, but a prefix dropped by the cap has at most a millionth of all suffixes.
    """
    counts = (
        map_batches(texts, partial(_extract_prefixes, sampler), "head long")
        .groupBy("head")
        .count()
    )
    hot_keys = counts.filter(col("count") > limit).orderBy(desc("count"), "head")
    prefixes = np.sort(
        hot_keys.limit(_MAX_COMMON_PREFIXES).toArrow()["head"].to_numpy()
    )
    return replace(
        sampler, common_heads=texts.sparkSession.sparkContext.broadcast(prefixes)
    )


def _extract_prefixes(sampler: _SuffixSampler, batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    suffixes = sampler.retain(words, words.hashes())
    text_indices = words.owners()[suffixes.starts]
    return {
        "head": suffixes.heads,
        "row": batch["row"].take(text_indices),
        "start": suffixes.starts - words.bounds[text_indices],
        "stop": suffixes.stops - words.bounds[text_indices],
    }


def _unnest(lists: pa.ListArray, words: Words) -> tuple[np.ndarray, ...]:
    """Flatten per-text struct lists into arrays: the text's first word index, then each field."""
    text_starts = np.repeat(
        words.bounds[:-1], lists.value_lengths().fill_null(0).to_numpy()
    )
    return text_starts, *(field.to_numpy() for field in lists.flatten().flatten())


def _unmatched_windows(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    text_starts, starts, stops = _unnest(batch["unmatched"], words)
    return coverage_mask(text_starts + starts, text_starts + stops, len(words))


def _extract_suffixes(sampler: _SuffixSampler, batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield suffixes with a non-unique prefix, with their right and reversed left context."""
    words = Words.split(batch["text"])
    window = sampler.window
    reach = sampler.reach
    hashes = words.hashes()
    text_indices = words.owners()
    suffixes = sampler.retain(words, hashes)
    word_fingerprints = fingerprints(hashes)

    def read_context(selected: np.ndarray, offsets: np.ndarray) -> pa.Array:
        low = suffixes.starts[selected, None]
        high = suffixes.stops[selected, None] - 1 + window
        indices = suffixes.positions[selected, None] + offsets
        context = word_fingerprints.take(indices, mode="clip") * (
            (low <= indices) & (indices < high)
        )
        return from_byte_buffers(
            context.tobytes(), np.arange(len(context) + 1) * reach * context.itemsize
        )

    for (candidates,) in iter_chunks(
        np.flatnonzero(~_unmatched_windows(batch, words)[suffixes.starts])
    ):
        positions = suffixes.positions[candidates]
        yield {
            "head": suffixes.heads[candidates],
            "after": read_context(candidates, np.arange(window - reach, window)),
            "before": read_context(candidates, -1 - np.arange(reach)),
            "row": batch["row"].take(text_indices[positions]),
            "position": positions - words.bounds[text_indices[positions]],
        }


def _rebatch_by_prefix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all suffixes with the same prefix are in one batch."""
    pending = []
    for batch in filter(len, batches):
        prefixes = batch["head"].to_numpy()
        if split_index := int(prefixes.searchsorted(prefixes[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, split_index)])
            pending = []
        pending.append(batch.slice(split_index))
    if pending:
        yield pa.concat_batches(pending)


def _common_prefix_lengths(prefixes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Count the leading context words shared with the previous row, or -1 if ``prefixes`` differ."""
    lengths = np.logical_and.accumulate(contexts[1:] == contexts[:-1], axis=1).sum(
        axis=1
    )
    return np.concatenate([[-1], np.where(prefixes[1:] == prefixes[:-1], lengths, -1)])


def _extend_matches(batch: pa.RecordBatch) -> dict:
    """Build bitmasks of each sorted suffix's windows that are a ``first`` or ``only`` occurrence.

    Suffixes that share a right context of a given length form a contiguous group. So do those that
    share a left context, when sorted by ``before``. Two suffixes contain the same window if they
    share both groups. Bit ``n`` of a mask is the window starting ``n`` words after ``origin``.
    """
    size = len(batch)
    prefixes = batch["head"].to_numpy()
    copies = batch["copies"].to_numpy()
    after = to_byte_buffers(batch["after"])[0].view(np.int32).reshape(size, -1)
    before = to_byte_buffers(batch["before"])[0].view(np.int32).reshape(size, -1)
    before_order = _sort_indices(batch, "head", "before")
    lcp_after = _common_prefix_lengths(prefixes, after)
    lcp_before = _common_prefix_lengths(prefixes[before_order], before[before_order])

    corpus_order = _sort_indices(batch, "row", "position")
    reach = after.shape[1]
    after_lengths = np.count_nonzero(after, axis=1)[corpus_order]
    before_lengths = np.count_nonzero(before, axis=1)[corpus_order]
    first_bits, unique_bits = np.zeros((2, size), np.int64)
    for right in range(reach + 1):
        left = reach - right
        group_ids = np.cumsum(lcp_after < right) * (size + 1)
        group_ids[before_order] += np.cumsum(lcp_before < left)
        rows = corpus_order[(after_lengths >= right) & (before_lengths >= left)]
        _, first_indices, counts = np.unique(
            group_ids[rows], return_index=True, return_counts=True
        )
        rows = rows[first_indices]
        first_bits[rows] |= 1 << right
        unique_bits[rows[(counts == 1) & (copies[rows] == 1)]] |= 1 << right
    has_first = first_bits != 0
    return {
        "row": batch["row"].filter(has_first),
        "origin": batch["position"].to_numpy()[has_first] - reach,
        "first": first_bits[has_first],
        "only": unique_bits[has_first],
    }


def _sort_indices(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    return pc.sort_indices(batch, [(name, "ascending") for name in columns]).to_numpy()


def _cut(window: int, batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    starts = words.window_starts(window)
    unmatched = _unmatched_windows(batch, words)
    text_starts, origins, first_bits, unique_bits = _unnest(batch["firsts"], words)

    def duplicate_word_mask(excluded_bits: np.ndarray) -> np.ndarray:
        suffix, shift = np.nonzero(
            excluded_bits[:, None] >> np.arange(_MAX_REACH + 1) & 1
        )
        excluded = unmatched.copy()
        excluded[(text_starts + origins)[suffix] + shift] = True
        duplicate_starts = starts[~excluded[starts]]
        return coverage_mask(duplicate_starts, duplicate_starts + window, len(words))

    repeated = duplicate_word_mask(unique_bits)
    removed = duplicate_word_mask(first_bits)
    removed_spans = _mask_to_spans(words, removed)
    return {
        "row": batch["row"],
        "n_words": words.counts,
        "n_repeated_words": words.count_per_text(repeated),
        "n_removed_words": words.count_per_text(removed),
        "repeated_spans": _mask_to_spans(words, repeated),
        "removed_spans": removed_spans,
        "text": list(
            map(_remove_spans, batch["text"].to_pylist(), removed_spans.to_pylist())
        ),
    }


def _mask_to_spans(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Convert a word mask to per-text code point spans, merging consecutive words."""
    contiguous = np.zeros(len(words) + 1, bool)
    contiguous[1:-1] = mask[:-1] & mask[1:]
    contiguous[words.bounds] = False
    first = np.flatnonzero(mask & ~contiguous[:-1])
    last = np.flatnonzero(mask & ~contiguous[1:])
    byte_offsets = np.stack([words.starts[first], words.ends[last]])
    char_offsets = words.code_points(byte_offsets, words.owners()[first])
    spans = pa.StructArray.from_arrays(list(char_offsets), ["start", "end"])
    return pa.ListArray.from_arrays(first.searchsorted(words.bounds), spans)


def _remove_spans(text: str, spans: list[dict]) -> str:
    segment_starts = [0, *(span["end"] for span in spans)]
    segment_ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(segment_starts, segment_ends))
