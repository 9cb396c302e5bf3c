"""Detect benchmark contamination in training documents, tolerating word substitutions.

A document *overlaps* a benchmark item if the two can be aligned so that all but a few words in a
window match. A *spaced seed* hashes only the words selected by a fixed mask, so it is unaffected by
substitutions in the mask's gaps. The masks are chosen so that at least one mask placement avoids
any allowed set of substitutions, which guarantees that no overlap is missed.

Document and benchmark seeds are joined, and each candidate is verified against its surrounding
words. A Bloom filter of benchmark seeds prunes nearly all non-matching corpus seeds before they are
emitted as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    zip_with,
)

from starmart.llm.documents import (
    to_list_array,
    extract_doc_id,
    iter_chunks,
    keyed_texts,
    map_batches,
    filter_by_row_keys,
    sanitized_text,
)
from starmart.llm.words import NOT_ALPHANUMERIC, Words, fingerprints, window_hashes
from starmart.operators.lookups import lookup
from starmart.sources.scratch import materialize_to_parquet

_BROADCAST_SEEDS = 500_000
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 29
_FILTER_PROBES = 4

_ITEM_SEEDS_SCHEMA = "seed long, item_id long, item_words array<int>, needed int"
_DOCUMENT_SEEDS_SCHEMA = (
    "seed long, row binary, words array<int>, starts array<int>, ends array<int>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and spaced seed masks for overlap detection.

    Attributes:
        window: Number of words in the alignment window.
        substitutions: Maximum number of mismatched words per window.
        masks: Spaced seed patterns, where ``1`` includes a word in the hash and ``0`` skips it.
        min_item_words: Minimum item length in words. Shorter items are not evidence of
            contamination and never match. Items that meet this minimum but have fewer than
            ``needed`` words must match exactly and in full.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "11110011",
        "101010111",
        "110110101",
        "10100001111",
        "1110010000011",
    )
    min_item_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.min_item_words <= self.needed <= self.window <= 31:
            raise ValueError(f"{self} is out of range")
        if any(
            len(mask) > self.window or mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError("a mask fits the window, and starts and ends with 1")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def needed(self) -> int:
        """Minimum number of matching words per window."""
        return self.window - self.substitutions

    @property
    def context(self) -> range:
        """Word offsets from a seed's start, covering every window that can contain the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag per document, with the matching ``item_ids`` and ``spans``.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. Words are runs of
    letters and digits, compared by hash, ignoring case and accents. Spans are non-overlapping,
    end-exclusive code point ranges. If several items have the same context around a seed match,
    the lowest id is reported.

    The result has one row per row of ``docs``, and rows with the same id and text get the same
    result. Texts are not truncated. Null text is treated as empty in both inputs. Rows with null
    ids are matched normally, but null item ids are omitted from ``item_ids``. Other columns are
    ignored. An empty benchmark flags no documents, and an empty corpus returns an empty result.
    """
    items = benchmark.select(
        benchmark["item_id"].cast("long"), sanitized_text(benchmark).alias("text")
    )
    item_seeds = materialize_to_parquet(
        map_batches(items, partial(_generate_item_seeds, config), _ITEM_SEEDS_SCHEMA)
        .groupBy("seed", "item_words", "needed")
        .agg(F.min("item_id").alias("item_id"))
    )
    seed_count = item_seeds.count()
    generate_seeds = partial(
        _generate_document_seeds, config, _build_bloom_filter(item_seeds, seed_count)
    )
    doc_seeds = map_batches(keyed_texts(docs), generate_seeds, _DOCUMENT_SEEDS_SCHEMA)
    matches = (
        _verified(_join_seeds(doc_seeds, item_seeds, seed_count), config)
        .groupBy("row")
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            collect_set("span").alias("spans"),
        )
        .withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        .select(
            "row", "item_ids", _merge_spans(col("starts"), col("ends")).alias("spans")
        )
    )
    joined = keyed_texts(docs).select("row").join(matches, "row", "left")
    return joined.select(
        extract_doc_id("row").alias("doc_id"),
        "row",
        col("spans").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contaminated_docs = find_contamination(docs, benchmark, config).filter(
        "contaminated"
    )
    return filter_by_row_keys(docs, contaminated_docs.select("row"), "left_anti")


def _join_seeds(doc_seeds: DataFrame, item_seeds: DataFrame, size: int) -> DataFrame:
    if size <= _BROADCAST_SEEDS:
        return doc_seeds.join(broadcast(item_seeds), "seed")
    return lookup(
        materialize_to_parquet(doc_seeds),
        item_seeds,
        "seed",
        spread_by="row",
        how="inner",
    )


def _verified(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return candidates with enough matching words in a window, and the ``span`` of those words."""
    indices = range(len(config.context))
    doc_words = col("words")
    item_words = col("item_words")
    word_matches = (
        (doc_words[i] == item_words[i]) & (doc_words[i] != 0) for i in indices
    )
    candidates = candidates.withColumn(
        "agree", sum(bit.cast("long") * (1 << i) for i, bit in enumerate(word_matches))
    )

    windows = (
        col("agree").bitwiseAND(((1 << config.window) - 1) << start)
        for start in range(len(indices) - config.window + 1)
    )
    valid_windows = (
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )
    candidates = candidates.withColumn(
        "matched", reduce(lambda acc, bits: acc.bitwiseOR(bits), valid_windows)
    )

    matched = col("matched")
    first = bit_count(matched.bitwiseAND(-matched) - 1)
    last = length(F.bin(matched)) - 1
    span = struct(get("starts", first).alias("start"), get("ends", last).alias("end"))
    # Use explode instead of a filter so the expressions above are evaluated only once per row.
    spans = when(matched != 0, array(span))
    return candidates.select("row", "item_id", explode(spans).alias("span"))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted start and end offsets."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def _build_bloom_filter(item_seeds: DataFrame, size: int) -> Broadcast:
    """Build and broadcast a Bloom filter for ``size`` benchmark seeds, capped at 64 MiB.

    Exceeding its capacity sends more false positives to the join but never causes false negatives.
    """
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (size + 1)).bit_length(), _MAX_FILTER_BITS
    )
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned("seed", 32)
    probes = array(*((low + i * high) % num_bits for i in range(_FILTER_PROBES)))
    nonzero_blocks = (
        item_seeds.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_blocks["index"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(bitset: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    candidate_indices = np.arange(len(seeds))
    index_mask = 64 * len(bitset) - 1
    for i in range(_FILTER_PROBES):
        bit_indices = (seeds + i * (seeds >> 32) if i else seeds).view(
            np.int64
        ) & index_mask
        hits = np.flatnonzero(bitset[bit_indices >> 6] >> (bit_indices & 63) & 1)
        candidate_indices = candidate_indices[hits]
        seeds = seeds[hits]
    return candidate_indices


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(texts, NOT_ALPHANUMERIC).folded("NFKD", r"[^\pL\pN]+")


def _hash_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    return window_hashes(hashes, _mask_offsets(mask), seed=int(mask, 2))


def _extract_seed_context(
    config: OverlapConfig, words: Words, hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's text index, context word indices and context word fingerprints.

    Fingerprints are 0 for positions outside the text.
    """
    bounds = words.bounds
    text_indices = bounds.searchsorted(positions, side="right") - 1
    unclipped_indices = positions[:, None] + np.array(config.context)
    word_indices = unclipped_indices.clip(
        bounds[text_indices, None], bounds[text_indices + 1, None] - 1
    )
    return (
        text_indices,
        word_indices,
        fingerprints(hashes[word_indices]) * (word_indices == unclipped_indices),
    )


def _generate_item_seeds(
    config: OverlapConfig, batch: pa.RecordBatch
) -> Iterator[dict]:
    words = _tokenize(batch["text"])
    hashes, counts = words.hashes(), words.counts
    is_long = np.repeat(counts >= config.needed, counts)
    starts = {mask: words.window_starts(len(mask)) for mask in config.masks}
    starts = [(mask, indices[is_long[indices]]) for mask, indices in starts.items()]
    is_short = (counts >= config.min_item_words) & (counts < config.needed)
    starts.append(("1" * config.min_item_words, words.bounds[:-1][is_short]))

    seeds = np.concatenate(
        [_hash_seeds(hashes, mask)[indices] for mask, indices in starts]
    )
    for seed_chunk, positions in iter_chunks(
        seeds, np.concatenate([indices for _, indices in starts])
    ):
        text_indices, _, word_fingerprints = _extract_seed_context(
            config, words, hashes, positions
        )
        yield {
            "seed": seed_chunk.view(np.int64),
            "item_id": batch["item_id"].take(text_indices),
            "item_words": to_list_array(word_fingerprints),
            "needed": np.minimum(counts[text_indices], config.needed),
        }


def _generate_document_seeds(
    config: OverlapConfig, bloom_filter: Broadcast, batch: pa.RecordBatch
) -> Iterator[dict]:
    words = _tokenize(batch["text"])
    hashes = words.hashes()
    for mask in (*config.masks, "1" * config.min_item_words):
        seeds = _hash_seeds(hashes, mask)
        for (positions,) in iter_chunks(_probe_bloom_filter(bloom_filter.value, seeds)):
            text_indices, word_indices, word_fingerprints = _extract_seed_context(
                config, words, hashes, positions
            )
            word_offsets = np.stack(
                [words.starts[word_indices], words.ends[word_indices]]
            )
            starts, ends = words.code_points(word_offsets, text_indices[:, None])
            yield {
                "seed": seeds[positions].view(np.int64),
                "row": batch["row"].take(text_indices),
                "words": to_list_array(word_fingerprints),
                "starts": to_list_array(starts),
                "ends": to_list_array(ends),
            }
