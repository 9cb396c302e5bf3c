"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

from starmart.llm.deobfuscation import RewrittenText
from starmart.llm.pii import PII_TYPES, find_pii, redact_pii
from starmart.llm.queries import personal_data
from tests.llm.corpora import collect_by_id, make_documents_df, read_stored_rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    weighted_digits = (
        d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(text)))
    )
    return sum(d - 9 * (d > 9) for d in weighted_digits) % 10 == 0


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

OBFUSCATED_PII_CASES = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(at)example.org"),
    ("email", "ann dot lee at mail dot example DOT org"),
    ("email", "ann AT example.org"),
    ("email", "ann @ example.org"),
    ("email", "ann＠ex\N{CYRILLIC SMALL LETTER A}mple．org"),
    ("email", "ann@exam\N{ZERO WIDTH SPACE}ple.\N{LATIN SMALL LIGATURE FI}"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "Four one-one, one 1111 1111 111 one"),
    ("phone", "plus one five five five five five five zero one two three"),
    ("phone", "+١ (555) 555–0123"),
]


def find_plain_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_matches_pii_definitions(spark, sample):
    def serialize_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    expected = {}
    for doc in read_stored_rows(sample, "documents"):
        spans, card_candidates = find_plain_pii_spans(doc["text"]), re.finditer(
            r"\b[0-9]{16}\b", doc["text"]
        )
        extra_card_spans = {
            ("card", *match.span())
            for match in card_candidates
            if is_luhn_valid(match[0])
        } - set(spans)
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES)
        digest = sha256(serialize_spans(spans).encode()).hexdigest()
        all_spans = serialize_spans([*spans, *extra_card_spans])
        expected[doc["doc_id"]] = (
            doc["doc_id"],
            *counts,
            digest,
            all_spans,
            len(extra_card_spans),
        )
    assert collect_by_id(personal_data(spark, sample)) == expected


def test_detects_all_plain_spans_in_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *"a@.+- (_é😀1",
        "255.",
        "256.",
        "007.",
        "1.2.3.4",
        "x@y.z",
        "+1 555",
        "5550123",
    ]
    fragments += ["4111111111111111", "0000", " dot ", " at ", "one ", "１"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(5000)]
    actual = collect_by_id(find_pii(make_documents_df(spark, list(enumerate(texts)))))
    for n, text in enumerate(texts):
        assert [
            span[:3] for span in actual[n].spans if not span.disguised
        ] == find_plain_pii_spans(text)


def test_obfuscated_spans_map_to_source_offsets(spark):
    prefix = "😀\N{ZERO WIDTH JOINER} two [dot] things…; write: "
    suffix = "; thanks"
    docs_df = make_documents_df(
        spark,
        [
            (n, prefix + text + suffix)
            for n, (_, text) in enumerate(OBFUSCATED_PII_CASES)
        ],
    )
    detected = collect_by_id(find_pii(docs_df))
    redacted = collect_by_id(redact_pii(docs_df))
    for n, (pii_type, text) in enumerate(OBFUSCATED_PII_CASES):
        assert detected[n].spans == [(pii_type, len(prefix), len(prefix + text), True)]
        assert redacted[n].text == f"{prefix}[{pii_type.upper()}]{suffix}"


def test_redacts_adjacent_numbers_separately(spark):
    cases = {
        "+1 (555) 555-0123 4111111111111111 ok": "[PHONE] [CARD] ok",
        "+1 (555) 555-0123 4111 1111 1111 1111": "[PHONE] [CARD]",
        "4111111111111111 192.0.2.7 4111111111111111": "[CARD] [IP] [CARD]",
    }
    actual = collect_by_id(redact_pii(make_documents_df(spark, list(enumerate(cases)))))
    assert [actual[n].text for n in range(len(cases))] == list(cases.values())


def test_no_false_positives_in_ordinary_prose(spark):
    texts = [
        "Look at example.org at one, or at two on the dot.",
        "Привет, one plus two is three.",
    ]
    result_df = find_pii(make_documents_df(spark, list(enumerate(texts))))
    assert [row.spans for row in result_df.collect()] == [[], []]


def test_edge_case_rows(spark):
    long_text = f"{'a' * 500_000} {'9' * 500_000} @ {'x at ' * 50_000};"
    cases = [(1, None, None), (2, "", ""), (None, "+378282246310005", "[PHONE]")]
    cases += [(3, "a@b.c 10.0.0.1", "[EMAIL] [IP]")] * 2 + [
        (3, f"{long_text}a@b.c", f"{long_text}[EMAIL]")
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    result_df = redact_pii(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        case[::2] for case in cases
    )
    assert find_pii(docs_df).filter("doc_id = 1").first().spans == []


def test_empty_table(spark):
    assert find_pii(make_documents_df(spark, [])).collect() == []


def test_source_span_handles_length_changing_edits():
    rewritten = RewrittenText("a--bXcdefg", [(1, 3, ""), (4, 5, "123"), (5, 8, "_")])
    assert rewritten.text == "ab123_fg"
    expected_spans = [(0, 1), (3, 4), (4, 5), (4, 5), (4, 5), (5, 8), (8, 9), (9, 10)]
    assert [rewritten.source_span(n, n + 1) for n in range(8)] == expected_spans
