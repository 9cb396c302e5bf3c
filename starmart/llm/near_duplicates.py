"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for each hash table. Here each document gets a small
number of *half keys* of four minhashes each, and every pair of them forms its key in one table
(Andoni and Indyk, "Efficient algorithms for substring near neighbor problem", 2006). Twenty half
keys therefore populate 190 tables from 80 minhashes instead of 1,520.

Documents that share a bucket are only candidate pairs. Each edge is verified on the full shingle
sets, in two passes that avoid all-pairs comparison in large components without losing recall:

1. Each document is compared with one leader, the most representative document it collides with in
   a subset of the tables. If they do not match, it falls back to the leader of each of its large
   buckets in those tables.
2. In any bucket that still spans multiple components, documents outside the largest component are
   compared with the rest in a blocked join. Exact bounds on the overlap prune most of them.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    every,
    explode,
    expr,
    first,
    getbit,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.documents import (
    to_list_array,
    bounded_batches,
    extract_doc_id,
    keyed_texts,
    map_batches,
    row_key,
    filter_by_row_keys,
)
from starmart.llm.words import Words, combine, cumulative_offsets, window_hashes
from starmart.operators.components import connected_components
from starmart.operators.lookups import broadcast_if_small, lookup, with_group_totals
from starmart.operators.stacking import union_all
from starmart.sources.scratch import materialize_to_parquet

_HASHES_PER_HALF = 4
_MAX_HALF_KEYS = 63
_PARITY_WORDS = 16
_LARGE_BUCKET_THRESHOLD = 32
_LONG_TEXT_BUCKET_THRESHOLD = 2
_BLOCK_SIZE = 256
_MULTIPLE_GROUPS = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is treated as a single shingle.
        percent: Minimum Jaccard similarity between shingle sets, as a percentage.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no bucket (the
            false negative rate). It drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")
        if self.chance_of_miss(_MAX_HALF_KEYS) > self.miss_rate:
            raise ValueError(
                f"{self} needs too many tables: raise percent or miss_rate"
            )

    def links(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def chance_of_miss(self, halves: int) -> float:
        """Return the probability that a pair at the threshold shares fewer than two half keys."""
        p_match = (self.percent / 100) ** _HASHES_PER_HALF
        return (1 - p_match) ** halves + halves * p_match * (1 - p_match) ** (
            halves - 1
        )

    @property
    def halves(self) -> int:
        """The minimum number of half keys needed to satisfy ``miss_rate``."""
        return next(n for n in count(2) if self.chance_of_miss(n) <= self.miss_rate)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``n_shingles``, ``component_id`` and ``kept``.

    Each cluster is a connected component of the similarity graph. Its lowest id is the
    ``component_id``, and its first document is marked ``kept``. Texts are tokenized on ASCII
    whitespace, with only A to Z lowercased, and are never truncated.

    Returns one row per input row. Null texts and texts with no words never match. Null ids sort
    last. Rows that share an id are treated as separate documents, ordered by text hash, and rows
    with the same id and text get the same result. Other columns are ignored, and empty input
    produces an empty result.
    """
    schema = "row binary, n_shingles long, set_hash binary, halves array<long>"
    sketches = materialize_to_parquet(
        map_batches(keyed_texts(docs), partial(_compute_sketches, config), schema)
    )
    sets = materialize_to_parquet(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(
            F.min("row").alias("node"),
            *(first(c).alias(c) for c in ("n_shingles", "halves")),
        )
    )
    components = _with_component(sets, _find_components(docs, sets, config))[
        ["set_hash", "component"]
    ]
    assignments = lookup(
        sketches.drop("halves"), components, "set_hash", spread_by="row"
    )
    return assignments.withColumn("component", coalesce("component", "row")).select(
        extract_doc_id("row").alias("doc_id"),
        "row",
        "n_shingles",
        extract_doc_id("component").alias("component_id"),
        (col("row") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` cluster, preserving all columns.

    If the kept document has exact duplicates (same id and text), only one copy is retained.
    """
    key_counts = group_near_duplicates(docs, config).groupBy("row", "kept").count()
    duplicate_keys = materialize_to_parquet(
        key_counts.filter(~col("kept") | (col("count") > 1))
    )
    exact_duplicates = filter_by_row_keys(
        docs, duplicate_keys.filter("kept").select("row"), "left_semi"
    )
    deduplicated = exact_duplicates.groupBy(row_key(exact_duplicates)).agg(
        first(struct("*")).alias("whole")
    )
    return filter_by_row_keys(docs, duplicate_keys.select("row"), "left_anti").union(
        deduplicated.select("whole.*")
    )


def _find_components(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign a ``component`` to each ``node`` (distinct shingle set) that may share a bucket."""
    sets = materialize_to_parquet(_with_shared_half_keys(sets))
    candidates = keyed_texts(filter_by_row_keys(docs, sets.select("node"), "left_semi"))
    schema = "node binary, text string, parity array<long>"
    compute_parity = partial(_compute_parity_signatures, config)
    texts = materialize_to_parquet(
        map_batches(candidates.dropDuplicates(["row"]), compute_parity, schema)
    )

    leader_edges = _link_to_leaders(sets, texts, config)
    components = materialize_to_parquet(
        _with_component(sets, connected_components(leader_edges))
    )

    members = materialize_to_parquet(
        _prune_by_overlap_bounds(
            _plan_bucket_searches(components, config), texts, config
        )
    )
    cross_edges = _verify_pairs(
        materialize_to_parquet(_possible_links(members, config)), texts, config
    )
    merged = connected_components(cross_edges.select("component", "other_component"))
    merged = lookup(
        components, merged.toDF("component", "merged"), "component", spread_by="node"
    )
    return merged.select("node", coalesce("merged", "component").alias("component"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _with_shared_half_keys(sets: DataFrame) -> DataFrame:
    """Null out half keys that are unique to one set, and record their count as ``oddity``.

    Unique half keys cannot cause a bucket collision. Sets with fewer than two remaining half keys
    cannot share any bucket and are dropped.
    """
    unshared = (
        sets.select("node", posexplode("halves").alias("slot", "half"))
        .groupBy("half", "slot")
        .agg(F.count("*").alias("sets"), F.min("node").alias("node"))
        .filter(col("sets") == 1)
        .groupBy("node")
        .agg(bit_or(expr("shiftleft(1L, slot)")).alias("unshared"))
    )
    bitmask = zeroifnull("unshared")
    halves = transform(
        "halves", lambda half, slot: when(getbit(bitmask, slot) == 0, half)
    )
    return (
        sets.join(unshared, "node", "left")
        .filter(size("halves") - bit_count(bitmask) >= 2)
        .select(
            "node",
            "n_shingles",
            bit_count(bitmask).alias("oddity"),
            halves.alias("halves"),
        )
    )


def _explode_half_keys(sets: DataFrame) -> DataFrame:
    return sets.select("*", posexplode("halves").alias("slot", "half")).dropna(
        subset="half"
    )


def _explode_buckets(sets: DataFrame, partners: int) -> DataFrame:
    """Emit one row per set and hash table, pairing each half key with the next ``partners``."""
    next_halves = array_compact(F.slice("halves", col("slot") + 2, partners))
    pairs = _explode_half_keys(sets).withColumn("partner", explode(next_halves))
    return pairs.withColumn("bucket", xxhash64("half", "partner")).drop(
        "halves", "partner"
    )


def _link_to_leaders(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges from nodes to their bucket leaders (the first pass).

    Fallback leaders let a large component form even when it shares buckets with another.
    """
    leaders = materialize_to_parquet(_find_bucket_leaders(sets))
    edges = materialize_to_parquet(
        _verify_pairs(leaders.select("node", "other"), texts, config)
    )
    fallbacks = leaders.select("node", explode("fallbacks").alias("other"))
    retry_pairs = materialize_to_parquet(fallbacks.join(edges, "node", "left_anti"))
    return (
        edges
        if retry_pairs.isEmpty()
        else edges.union(_verify_pairs(retry_pairs, texts, config))
    )


def _find_bucket_leaders(sets: DataFrame) -> DataFrame:
    """Pair each ``node`` with its lowest-``oddity`` bucket leader, returned as ``other``.

    Only buckets of adjacent half keys are used. ``fallbacks`` lists the remaining leaders of the
    node's large buckets, so it has at most one entry per half key.
    """
    members = _explode_buckets(sets, partners=1)
    leaders = materialize_to_parquet(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"), F.min(struct("oddity", "node")).alias("leader")
        )
        .filter(col("size") > 1)
    )
    large_bucket_leaders = collect_set(
        when(col("size") > _LARGE_BUCKET_THRESHOLD, col("leader.node"))
    )
    return (
        lookup(members, leaders, "bucket", spread_by="node", how="inner")
        .filter(col("node") != col("leader.node"))
        .groupBy("node")
        .agg(
            F.min("leader")["node"].alias("other"),
            large_bucket_leaders.alias("fallbacks"),
        )
        .withColumn("fallbacks", array_except("fallbacks", array("other")))
    )


def _plan_bucket_searches(components: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Plan the candidate searches for all buckets that span multiple components.

    Each member of a ``search`` is a query (``asks``), a target (``answers``) or both. Nodes outside
    a bucket's largest component are compared with each other. They also query the members of that
    component that have the bucket's first half key, which avoids replicating a large component once
    per hash table.
    """
    members = _explode_buckets(components, partners=config.halves)
    mixed_buckets = materialize_to_parquet(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("main"),
            F.count("*").alias("groups"),
        )
        .filter(col("groups") > 1)
        .select("bucket", col("main.component").alias("main"))
    )
    minority_members = materialize_to_parquet(
        lookup(members, mixed_buckets, "bucket", spread_by="node", how="inner")
        .filter(col("component") != col("main"))
        .select("node", "n_shingles", "component", "bucket", "main", "half")
    )

    def assign_role(
        df: DataFrame, *key_cols: str, is_query: bool, is_target: bool
    ) -> DataFrame:
        role_cols = {
            "search": xxhash64(*key_cols),
            "asks": lit(is_query),
            "answers": lit(is_target),
        }
        return df.withColumns(role_cols).select(
            "node", "n_shingles", "component", *role_cols
        )

    roles = union_all(
        [
            assign_role(minority_members, "bucket", is_query=True, is_target=True),
            assign_role(
                minority_members, "main", "half", is_query=True, is_target=False
            ).distinct(),
            assign_role(
                _explode_half_keys(components),
                "component",
                "half",
                is_query=False,
                is_target=True,
            ),
        ]
    )
    return _with_search_sizes(materialize_to_parquet(roles))


def _with_search_sizes(roles: DataFrame) -> DataFrame:
    """Keep searches that span multiple components and add their size statistics.

    ``crowded`` flags large searches, and ``smallest`` is the minimum shingle count. When every
    member is both a query and a target, the largest component's queries are redundant and are
    skipped, because the other components' queries find the same pairs.
    """
    component_stats = roles.groupBy("search", "component").agg(
        count_if("asks").alias("askers"),
        count_if("answers").alias("answerers"),
        count_if(col("asks") & col("answers")).alias("both"),
        F.min("n_shingles").alias("smallest"),
    )
    num_queries = F.sum("askers") - F.max("both")
    # Parity signatures are a weak filter for long texts, so use a lower size threshold for them.
    is_long = F.min("smallest") > 2 * 64 * _PARITY_WORDS
    size_threshold = when(is_long, _LONG_TEXT_BUCKET_THRESHOLD).otherwise(
        _LARGE_BUCKET_THRESHOLD
    )
    searches = component_stats.groupBy("search").agg(
        ((num_queries > 0) & (F.count("*") > 1)).alias("has_pair"),
        (least(num_queries, F.sum("answerers")) > size_threshold).alias("crowded"),
        F.min("smallest").alias("smallest"),
        max_by("component", "both").alias("largest"),
    )
    members = lookup(
        roles,
        materialize_to_parquet(searches.filter("has_pair")),
        "search",
        "node",
        "inner",
    )
    is_redundant = col("answers") & (col("component") == col("largest"))
    return members.withColumn("asks", col("asks") & ~is_redundant).drop(
        "has_pair", "largest"
    )


def _prune_by_overlap_bounds(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add ``parity`` and an overlap upper bound (``shareable``); drop members that cannot match.

    Shared boilerplate puts many unrelated documents in one bucket, and two versions of a page put
    all copies of both there. Counting shingles across all members of large (``crowded``) searches
    identifies those with too much text exclusive to their component to match any other.
    """
    members = materialize_to_parquet(members)
    large_search_nodes = members.filter("crowded").select(
        "node", xxhash64("component").alias("group")
    )
    exclusive_counts = materialize_to_parquet(
        _count_exclusive_shingles(
            broadcast_if_small(large_search_nodes.distinct()), texts, config
        )
    )
    # The counts are valid for any search, even a small one, whose members were all counted.
    all_counted = every(col("own").isNotNull()).alias("counted")
    members = with_group_totals(
        members.join(exclusive_counts, "node", "left"), "search", "node", all_counted
    )
    max_overlap = col("n_shingles") - when(col("counted"), col("own")).otherwise(0)
    best_match_size = greatest("smallest", max_overlap)
    can_match = config.links(max_overlap, col("n_shingles") + best_match_size)
    return (
        members.filter(can_match)
        .withColumn("shareable", max_overlap)
        .join(texts.drop("text"), "node")
    )


def _count_exclusive_shingles(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``own``, a lower bound on each node's shingles that are exclusive to its component.

    Exclusivity is relative to ``nodes``. The count covers shingles unique to the node, plus those
    in its component's *core*: shingles shared by multiple members and by no other component. The
    core is taken from a single member, so it is never larger than one document. Any shingles it
    omits count as shareable, which cannot cause false negatives.
    """
    node_texts = texts.select("node", "text").join(nodes, "node")
    set_count = col("sets")
    schema = "shingle long, sets long, node binary, group long"
    exclusive_group = when(F.min("group") == F.max("group"), F.min("group"))
    exclusive_shingles = materialize_to_parquet(
        map_batches(node_texts, partial(_count_shingles, config), schema)
        .groupBy("shingle")
        .agg(
            F.sum(set_count).alias("sets"),
            F.min("node").alias("node"),
            exclusive_group.alias("group"),
        )
        .filter(col("group") != _MULTIPLE_GROUPS)
        .groupBy("node", "group")
        .agg(
            count_if(set_count == 1).alias("own"),
            collect_list(when(set_count > 1, col("shingle"))).alias("core"),
        )
    )
    largest_core = max_by("core", size("core")).alias("core")
    cores = materialize_to_parquet(
        exclusive_shingles.filter(size("core") > 0).groupBy("group").agg(largest_core)
    )
    with_core = lookup(node_texts, cores, "group", "node", "inner", usage=nodes)
    core_counts = map_batches(
        with_core, partial(_count_core_shingles, config), "node binary, own long"
    )
    zero_counts = nodes.select("node", lit(0).alias("own"))
    counts = union_all(
        [core_counts, exclusive_shingles.select("node", "own"), zero_counts]
    )
    return counts.groupBy("node").agg(F.sum("own").alias("own"))


def _possible_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate candidate pairs with a blocked join, emitting only those that pass the bounds."""
    block_counts = (
        members.filter("answers")
        .groupBy("search")
        .agg(ceil(F.count("*") / _BLOCK_SIZE))
    )
    members = lookup(
        members,
        materialize_to_parquet(block_counts.toDF("search", "blocks")),
        "search",
        "node",
        "inner",
    )
    num_blocks = col("blocks")
    queries = members.filter("asks").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    targets = members.filter("answers").withColumn(
        "block", pmod(xxhash64("node"), num_blocks)
    )
    is_canonical_pair = expr("NOT other.asks OR one.component < other.component")
    pairs = queries.alias("one").join(targets.alias("other"), ["search", "block"])
    return (
        pairs.filter(is_canonical_pair & _is_candidate_pair(config))
        .select(
            "one.node",
            "one.component",
            col("other.node").alias("other"),
            col("other.component").alias("other_component"),
        )
        .distinct()
    )


def _is_candidate_pair(config: SimilarityConfig) -> Column:
    """Build a predicate that rejects only pairs that cannot meet the similarity threshold.

    Each shingle flips one parity bit, so the Hamming distance between two signatures is a lower
    bound on the size of the sets' symmetric difference.
    """
    hamming_distance = sum(
        bit_count(col("one.parity")[i].bitwiseXOR(col("other.parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    size_sum = col("one.n_shingles") + col("other.n_shingles")
    max_overlap = least("one.shareable", "other.shareable")
    return config.links(max_overlap, size_sum) & config.links(
        (size_sum - hamming_distance) / 2, size_sum
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep ``node``/``other`` pairs that meet the Jaccard threshold on exact, unhashed shingles."""
    pair_nodes = broadcast_if_small(
        pairs.select("node").union(pairs.select("other")).distinct()
    )
    texts = texts.select("node", "text").join(pair_nodes, "node", "left_semi")
    columns = pairs.columns
    text_pairs = lookup(pairs, texts, "node", "other", "inner")
    text_pairs = lookup(
        text_pairs,
        texts.toDF("other", "other_text"),
        "other",
        "node",
        "inner",
        usage=pairs,
    )
    schema = ", ".join(f"{name} binary" for name in columns)

    def filter_matches(batch: pa.RecordBatch) -> dict:
        get_shingles = cache(partial(_exact_shingles, config.shingle_words))
        sides = (
            map(get_shingles, batch[side].to_pylist())
            for side in ("text", "other_text")
        )
        overlap, size_sum = np.array(
            [(len(a & b), len(a) + len(b)) for a, b in zip(*sides)]
        ).T
        is_match = config.links(overlap, size_sum)
        return {name: batch[name].filter(is_match) for name in columns}

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return bounded_batches(bounded_batches(batches), "other_text")

    return map_batches(text_pairs, filter_matches, schema, split_batches)


def _exact_shingles(length: int, text: str) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(length)))) or {tuple(words)}


def _hashed_shingles(config: SimilarityConfig, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts))
    length = config.shingle_words
    hashes = words.hashes()
    windows = window_hashes(hashes, range(length))
    sets = []
    for start, stop in pairwise(words.bounds):
        if stop - start >= length:
            shingles = np.sort(windows[start : stop - length + 1])
            sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
        else:
            sets.append(
                combine(hashes[start:stop, None]) if stop > start else hashes[:0]
            )
    return sets


def _compute_sketches(config: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sets = _hashed_shingles(config, batch["text"])
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = cumulative_offsets(sizes)[:-1]

    def minhash(seed: int) -> np.ndarray:
        # The shingles are already hashed, so an odd multiplier is enough to permute them.
        multiplier = np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)
        return np.minimum.reduceat(shingles * multiplier, starts[sizes > 0])

    halves = np.zeros((len(sets), config.halves), np.uint64)
    for slot in range(halves.shape[1]):
        seeds = range(slot * _HASHES_PER_HALF, (slot + 1) * _HASHES_PER_HALF)
        halves[sizes > 0, slot] = combine(map(minhash, seeds), seed=slot)
    return {
        "row": batch["row"],
        "n_shingles": sizes,
        "set_hash": [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ],
        "halves": to_list_array(halves.view(np.int64)),
    }


def _compute_parity_signatures(config: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sets = _hashed_shingles(config, batch["text"])
    num_bits = 64 * _PARITY_WORDS
    parity_bits = [
        np.bincount(shingle_set.view(np.int64) % num_bits, minlength=num_bits) % 2 == 1
        for shingle_set in sets
    ]
    return {
        "node": batch["row"],
        "text": batch["text"],
        "parity": to_list_array(np.packbits(parity_bits, axis=1).view(np.int64)),
    }


def _count_shingles(config: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    """Return each distinct shingle in a batch with its set count, first node and group.

    The group is ``_MULTIPLE_GROUPS`` if the shingle occurs in more than one.
    """
    sets = _hashed_shingles(config, batch["text"])
    row_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    shingles, first_indices, inverse, counts = np.unique_all(np.concatenate(sets))
    occurrence_groups = batch["group"].to_numpy()[row_indices]
    shingle_groups = occurrence_groups[first_indices]
    shingle_groups[inverse[occurrence_groups != shingle_groups[inverse]]] = (
        _MULTIPLE_GROUPS
    )
    nodes = batch["node"].take(row_indices[first_indices])
    return {
        "shingle": shingles.view(np.int64),
        "sets": counts,
        "node": nodes,
        "group": shingle_groups,
    }


def _count_core_shingles(config: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sets = _hashed_shingles(config, batch["text"])
    cores = (core.values.to_numpy().view(np.uint64) for core in batch["core"])
    counts = [
        len(np.intersect1d(shingle_set, core, assume_unique=True))
        for shingle_set, core in zip(sets, cores)
    ]
    return {"node": batch["node"], "own": counts}
