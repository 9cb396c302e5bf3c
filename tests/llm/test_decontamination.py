import random
import re
from collections import Counter
from itertools import combinations

import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from starmart.llm.queries import benchmark_overlaps
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_words,
    read_stored_rows,
    table,
    text_of,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def has_fuzzy_overlap(words, item):
    """Return whether any alignment matches at least 10 words in a 13-word window."""
    for offset in range(-len(item), len(words)):
        matches = [
            0 <= offset + n < len(words) and words[offset + n] == w
            for n, w in enumerate(item)
        ]
        if any(sum(matches[start : start + 13]) >= 10 for start in range(len(matches))):
            return True
    return False


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, sample):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(item) for item in read_stored_rows(sample, "benchmark")]
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_stored_rows(sample, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = collect_by_id(benchmark_overlaps(spark, sample))
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in actual.items()} == expected


def test_detects_overlap_with_three_substitutions_but_not_four(spark):
    item = random_words(1, 13)
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        text_of(["x" if n in positions else w for n, w in enumerate(item)])
        for positions in substitutions
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    actual = collect_by_id(
        find_contamination(docs_df, make_benchmark_df(spark, [(1, text_of(item))]))
    )
    assert all(
        actual[n].contaminated == (len(positions) == 3)
        for n, positions in enumerate(substitutions)
    )


@pytest.mark.parametrize("broadcast_seeds", [0, 10**6])
def test_small_vocabulary_matches_brute_force(
    spark, as_if_large, monkeypatch, broadcast_seeds
):
    monkeypatch.setattr(decontamination, "_BROADCAST_SEEDS", broadcast_seeds)
    rng = random.Random(3)
    items = [rng.choices("abc", k=rng.randint(10, 25)) for _ in range(4)]
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(150)]
    docs_df = make_documents_df(spark, list(enumerate(map(text_of, texts))))
    actual = collect_by_id(
        find_contamination(
            docs_df, make_benchmark_df(spark, list(enumerate(map(text_of, items))))
        )
    )
    expected = [
        [n for n, item in enumerate(items) if has_fuzzy_overlap(words, item)]
        for words in texts
    ]
    assert 20 < sum(map(bool, expected)) < 130
    assert [actual[n].item_ids for n in range(len(texts))] == expected


def test_spans_cover_a_reformatted_item(spark):
    item = random_words(1, 30)
    short_item = random_words(2, 6)
    reformatted = " — ".join(f"{word.upper()}!!" for word in item).removesuffix("!!")
    texts = [f"😀 first {reformatted}, then more.{text_of(item)}"]
    texts += [text_of(["a"], short_item), text_of(short_item[:5])]
    benchmark_df = make_benchmark_df(
        spark, [(7, text_of(item)), (8, text_of(short_item)), (9, "a")]
    )
    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, list(enumerate(texts))), benchmark_df
        )
    )
    span_texts = [
        [text[start:end] for start, end in actual[n].spans]
        for n, text in enumerate(texts)
    ]
    assert span_texts == [[reformatted, text_of(item)], [text_of(short_item)], []]
    assert [actual[n].item_ids for n in range(3)] == [[7], [8], []]


def test_handles_edge_case_rows(spark):
    item = text_of(random_words(1, 20))
    null_id_item = text_of(random_words(2, 20))
    long_text = text_of(random_words(3, 200_000))
    benchmark_df = make_benchmark_df(
        spark,
        [(1, item), (1, item), (2, item), (None, null_id_item), (3, None), (4, "")],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
        (None, "fine"),
        (5, long_text),
    ]
    docs_df = make_documents_df(
        spark,
        clean_rows
        + [(3, item), (None, item), (4, null_id_item), (6, f"{long_text} {item}")],
    )
    result_df = drop_contaminated(docs_df, benchmark_df)
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(clean_rows)


def test_empty_tables(spark):
    rows = [(1, text_of(random_words(1, 20)))]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapConfig(masks=("1111111",))
