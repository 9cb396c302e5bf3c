import random
from collections import Counter

import pytest

from starmart.llm.passages import remove_repeated_passages
from starmart.llm.queries import repeated_passages
from tests.llm.corpora import (
    WORD,
    collect_by_id,
    make_documents_df,
    random_words,
    read_stored_rows,
    text_of,
)


def reference_impl(rows, length):
    """Return repeated and removed word counts and spans per document by indexing every n-gram."""
    matches_by_doc = {
        doc_id: list(WORD.finditer(text)) for doc_id, text in sorted(rows)
    }
    ngram_index = {}
    for doc_id, matches in matches_by_doc.items():
        words = [match[0] for match in matches]
        for start in range(len(words) - length + 1):
            ngram_hash = hash(tuple(words[start : start + length]))
            ngram_index.setdefault(ngram_hash, []).append((doc_id, start))
    positions_by_doc = {doc_id: (set(), set()) for doc_id in matches_by_doc}
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        for rank, (doc_id, start) in enumerate(occurrences):
            for positions in positions_by_doc[doc_id][: 2 if rank else 1]:
                positions.update(range(start, start + length))

    def to_char_spans(matches, positions):
        starts = sorted(matches[n].start() for n in positions if n - 1 not in positions)
        return list(
            zip(
                starts,
                sorted(matches[n].end() for n in positions if n + 1 not in positions),
            )
        )

    return {
        doc_id: (
            *map(len, position_sets),
            *(
                to_char_spans(matches_by_doc[doc_id], positions)
                for positions in position_sets
            ),
        )
        for doc_id, position_sets in positions_by_doc.items()
    }


def collect_spans(result_df):
    columns = "n_repeated_words", "n_removed_words", "repeated_spans", "removed_spans"
    return {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(result_df.select("doc_id", *columns)).items()
    }


def test_sample_matches_brute_force(spark, sample):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_stored_rows(sample, "documents")
    ]
    assert collect_spans(repeated_passages(spark, sample)) == reference_impl(rows, 50)


@pytest.mark.parametrize(("length", "common_head"), [(12, 1000), (12, 150), (2, 1000)])
def test_small_vocabulary_matches_brute_force(
    spark, configure, as_if_large, length, common_head
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(length)
    rows = [(n, " ".join(rng.choices("aé", k=rng.randint(0, 120)))) for n in range(60)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, common_head
    )
    assert collect_spans(result_df) == reference_impl(rows, length)


def test_minimum_passage_length_is_50_words(spark):
    long_passage = random_words(1, 50)
    short_passage = random_words(2, 49)
    rows = [
        (n, text_of([f"a{n}"], long_passage, [f"b{n}"], short_passage, [f"c{n}"]))
        for n in range(40)
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, rows), common_head=10)
    )
    assert {row.n_repeated_words for row in actual.values()} == {50}
    assert actual.pop(0).text == rows[0][1]
    assert all(
        row.text == f"a{n}  b{n} {text_of(short_passage)} c{n}"
        for n, row in actual.items()
    )


def test_edge_case_rows(spark):
    passage = text_of(random_words(1, 60))
    duplicate_text = text_of(random_words(2, 60))
    filler = text_of(random_words(3, 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, "same id"),
        (None, passage),
        (None, None),
    ]
    rows += [
        (4, duplicate_text),
        (4, duplicate_text),
        (5, f"{filler} {passage}"),
        (6, "la " * 20_000),
    ]
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    expected = [
        (1, 0, ""),
        (2, 0, ""),
        (3, 60, passage),
        (3, 0, "same id"),
        (None, 60, ""),
    ]
    expected += [
        (None, 0, ""),
        (4, 60, duplicate_text),
        (4, 60, duplicate_text),
        (5, 60, f"{filler} "),
    ]
    expected += [(6, 20_000, "la  ")]
    assert Counter((r.doc_id, r.n_repeated_words, r.text) for r in actual) == Counter(
        expected
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
