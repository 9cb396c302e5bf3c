import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import count_if

from starmart.llm import near_duplicates
from starmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from starmart.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_words,
    read_stored_rows,
    text_of,
)


def reference_impl(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            intersection_size = len(a & b)
            if components[id_a] != components[
                id_b
            ] and 100 * intersection_size >= threshold_pct * (
                len(a) + len(b) - intersection_size
            ):
                min_id, max_id = sorted((components[id_a], components[id_b]))
                components = {
                    doc_id: min_id if component_id == max_id else component_id
                    for doc_id, component_id in components.items()
                }
    return {
        doc_id: (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def mutate_words(words, num_substitutions, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_substitutions):
        words[position] = f"new{rng.random()}"
    return words


def test_sample_matches_brute_force(spark, sample):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_stored_rows(sample, "documents")
    ]
    assert collect_by_id(near_duplicate_groups(spark, sample)) == reference_impl(
        rows, 3, 85
    )


def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(1)
    base_words = random_words(1, 150)
    passage = random_words(2, 80)
    texts = [mutate_words(base_words, rng.randint(0, 6), rng) for _ in range(700)]
    texts += [mutate_words(text, 1, rng) for text in texts[:100]]
    texts += [passage + random_words(100 + n, rng.randint(3, 30)) for n in range(150)]
    texts += [
        mutate_words(random_words(4, 3000), rng.randint(30, 70), rng) for _ in range(20)
    ]
    texts.append(random_words(3, 150))
    for _ in range(40):
        texts.append(mutate_words(texts[-1], 3, rng))
    rng.shuffle(texts)
    rows = list(enumerate(map(text_of, texts)))
    result_df = group_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(3, 85)
    ).drop("row")
    assert collect_by_id(result_df) == reference_impl(rows, 3, 85)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = random_words(1, 104)
    other_words = random_words(2, 104)
    texts = [
        text_of(words),
        text_of(words[:84]),
        text_of(other_words),
        text_of(other_words[:83]),
    ]
    texts += ["Two  Words", "two\twords\n", "two words more", "é", "É", "", " "]
    actual = collect_by_id(
        group_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
    )
    assert [actual[n].component_id for n in range(11)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
    ]
    assert [actual[n].n_shingles for n in (0, 1, 4, 9)] == [100, 80, 1, 0]


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    text_a, text_b, text_c = (text_of(random_words(seed, 60)) for seed in range(3))
    long_text = text_of(random_words(3, 200_000))
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, text_a),
        (4, text_b),
        (None, text_c),
        (7, long_text),
    ]
    duplicate_rows = [
        (4, text_a),
        (None, text_a),
        (5, f"{text_b} more"),
        (None, text_c),
        (8, f"{long_text} more"),
    ]
    docs_df = make_documents_df(spark, expected_rows + duplicate_rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(expected_rows)


def test_empty_table(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_half_key_count_depends_on_miss_rate():
    assert SimilarityConfig(3, 85).halves == 20
    assert SimilarityConfig(3, 85, miss_rate=1e-9).halves > 20
    with pytest.raises(ValueError, match="too many tables"):
        SimilarityConfig(percent=30)


@pytest.mark.parametrize(
    "ending", [random_words(2, 34), []], ids=["reworded", "shortened"]
)
def test_avoids_pairwise_comparison_of_large_groups_just_below_threshold(
    spark, monkeypatch, ending
):
    group_size, base_words = 200, random_words(1, 300)
    variant_words = base_words[: 266 if ending else 240] + ending
    edits = [
        (words, position)
        for words in (base_words, variant_words)
        for position in range(group_size)
    ]
    texts = [
        text_of(words[:position], [f"edit{n}"], words[position + 1 :])
        for n, (words, position) in enumerate(edits)
    ]
    original_possible_links = near_duplicates._possible_links
    comparison_counts = []

    def spy_possible_links(members_df, similarity):
        pair_counts_df = members_df.groupBy("search").agg(
            count_if("asks") * count_if("answers")
        )
        comparison_counts.extend(count for _, count in pair_counts_df.collect())
        return original_possible_links(members_df, similarity)

    monkeypatch.setattr(near_duplicates, "_possible_links", spy_possible_links)
    result_df = group_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), SimilarityConfig(3, 85)
    )
    assert all(
        row.component_id == row.doc_id // group_size * group_size
        for row in result_df.collect()
    )
    assert sum(comparison_counts) < len(texts)
