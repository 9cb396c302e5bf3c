"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text, and again after each transducer that reverses obfuscation
such as ``ann [at] example [dot] org`` or separates concatenated numbers. Matches are mapped back to
source offsets, so redaction removes the entire obfuscated value and nothing else.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.llm.deobfuscation import (
    OBFUSCATION_PREFILTER,
    RewrittenText,
    Transducer,
    build_transducers,
)
from starmart.llm.documents import limit_arrow_batch_size, sanitized_text

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
_Span = tuple[str, int, int, bool]

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_NOT_DIGIT = re.compile("[^0-9]")
# Every unobfuscated PII value contains a match for this pattern.
_PLAIN_PII_PREFILTER = r"@|[0-9][ .-]?[0-9]|\+[0-9]"


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_NOT_DIGIT.sub("", match))]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match)) <= 15


class _Detector:
    """Finds the leftmost non-overlapping regex matches and drops those that fail validation.

    Args:
        lookbehind: Prevents retrying inside a character run where the pattern has just failed,
            which would take quadratic time and fail again.
    """

    def __init__(
        self, pattern: str, validator: Callable[[str], bool], lookbehind: str = ""
    ) -> None:
        self._here = re.compile(pattern)
        self._later = re.compile(lookbehind + pattern)
        self._accepts = validator

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        position = 0
        while match := self._here.match(text, position) or self._later.search(
            text, position
        ):
            if self._accepts(match[0]):
                yield match.span()
            position = match.end()


_DETECTORS = {
    "email": _Detector(
        rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        bool,
        f"(?<!{_LOCAL_PART})",
    ),
    "ip": _Detector(r"[0-9]++(?:\.[0-9]++){3}", _is_ip, "(?<![0-9])"),
    "card": _Detector(r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": _Detector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``, ordered by start, kind and end.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is ``disguised``
    if it was only detected after deobfuscation. IP addresses need octets up to 255, cards 12 to 19
    digits that pass the Luhn check, and phones a plus sign and 9 to 15 digits. Spans may overlap,
    but none is contained in an earlier match of the same kind.

    Returns one row per input row, regardless of id. Texts are not truncated, and null or empty text
    has no spans. Other columns are ignored, and empty input returns an empty result.
    """
    spans = _map_pii_spans(docs, lambda _, matches: matches, _SPANS_TYPE)
    return docs.select(docs["doc_id"], spans.alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null. All
    rows and other columns are preserved.
    """
    redacted = _map_pii_spans(docs, _redact, "string")
    return docs.withColumn("text", coalesce(redacted, docs["text"]))


def _map_pii_spans(
    docs: DataFrame, func: Callable[[str, list[_Span]], object], ddl: str
) -> Column:
    """Apply ``func`` to each text and its spans. Texts matching no prefilter are passed as empty."""
    transducers = build_transducers()
    return_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(return_type)

    def search(texts: pa.Array) -> pa.Array:
        plain_mask = pc.match_substring_regex(texts, _PLAIN_PII_PREFILTER).to_pylist()
        obfuscated_mask = pc.match_substring_regex(
            texts, OBFUSCATION_PREFILTER
        ).to_pylist()
        results = []
        for value, maybe_plain, maybe_obfuscated in zip(
            texts, plain_mask, obfuscated_mask
        ):
            source = value.as_py() if maybe_plain or maybe_obfuscated else ""
            results.append(
                func(
                    source, _find_spans(source, transducers if maybe_obfuscated else ())
                )
            )
        return pa.array(results, arrow_type)

    limit_arrow_batch_size(docs.sparkSession)
    return arrow_udf(search, return_type)(sanitized_text(docs))


def _find_spans(text: str, transducers: Sequence[Transducer]) -> list[_Span]:
    spans, rewrites = [], []
    covered = {kind: bytearray(len(text)) for kind in PII_TYPES}

    def detect(current_text: str) -> None:
        for kind, detector in _DETECTORS.items():
            for start, end in detector.spans(current_text):
                for rewrite in reversed(rewrites):
                    start, end = rewrite.source_span(start, end)
                if not all(covered[kind][start:end]):
                    covered[kind][start:end] = b"\1" * (end - start)
                    spans.append((kind, start, end, bool(rewrites)))

    detect(text)
    for transducer in transducers:
        if edits := list(transducer(text)):
            rewrites.append(RewrittenText(text, edits))
            detect(text := rewrites[-1].text)
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))


def _redact(text: str, spans: list[_Span]) -> str | None:
    """Return the text with spans replaced by placeholders, or None if there are no spans."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if spans else None
