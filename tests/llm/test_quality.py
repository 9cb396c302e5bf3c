from collections import Counter

from starmart.llm.quality import drop_low_quality_documents, evaluate_documents
from starmart.llm.queries import quality_verdicts
from tests.llm.corpora import (
    WORD,
    collect_by_id,
    random_words,
    read_stored_rows,
    table,
    text_of,
)

SCHEMA = "doc_id long, text string, source string"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_metrics_match_brute_force(spark, sample):
    actual = collect_by_id(quality_verdicts(spark, sample))
    for doc in read_stored_rows(sample, "documents"):
        row = actual.pop(doc["doc_id"])
        expected = compute_expected_metrics(doc["text"])
        assert row[1:6] == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row.kept and row.base_failed)
    assert not actual


def test_edge_case_rows(spark):
    valid_text = text_of(random_words(1, 60))
    texts = [
        None,
        "",
        " \n\t",
        "a\n \n \na\na\r\n\x1c\n\x1c",
        "é\xa0😀 <b> a a a a",
        valid_text,
    ]
    texts.append(text_of(random_words(2, 200_000), ["the", "very", "end"] * 2))
    rows = [(n, text, "site") for n, text in enumerate(texts)]
    rows += [(None, valid_text, None), (5, valid_text, "site"), (5, "other text", "")]
    actual = evaluate_documents(table(spark, rows, SCHEMA)).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in METRIC_COLUMNS)) for row in actual
    ) == Counter(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text, _ in rows
    )
    assert Counter(row.doc_id for row in actual if row.kept) == {5: 2, 6: 1, None: 1}


def test_blocks_only_hosts_with_sufficient_evidence(spark, as_if_large):
    source_counts = {f"site{n}.example": (18, 2) for n in range(12)}
    source_counts |= {"https://WWW.Spam.example/a": (2, 30), "spam.example": (2, 30)}
    source_counts |= {"small.example": (1, 2), None: (1, 40)}
    docs = [
        (text_of(random_words(n, 60 if n < n_passing else 5)), source)
        for source, (n_passing, n_failing) in source_counts.items()
        for n in range(n_passing + n_failing)
    ]
    docs_df = table(spark, [(n, *doc) for n, doc in enumerate(docs)], SCHEMA)
    actual = evaluate_documents(docs_df).collect()
    failure_rates = {row.host: row.host_failure_rate for row in actual}
    assert {row.host for row in actual if row.host_blocked} == {"spam.example"}
    assert 0.1 < failure_rates["site0.example"] < failure_rates["small.example"] < 0.5
    assert 0.5 < failure_rates["spam.example"] < 60 / 64

    filtered_df = drop_low_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        source: n_passing
        for source, (n_passing, _) in source_counts.items()
        if "pam" not in (source or "")
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected


def test_retains_valid_documents_in_low_quality_corpus(spark):
    rows = [
        (n, text_of(random_words(n, 60 if n < 4 else 3)), f"site{n % 2}")
        for n in range(40)
    ]
    assert set(
        collect_by_id(drop_low_quality_documents(table(spark, rows, SCHEMA)))
    ) == {0, 1, 2, 3}


def test_empty_table(spark):
    assert evaluate_documents(table(spark, [], SCHEMA)).collect() == []
