"""Transducers that deobfuscate identifiers while tracking offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic, Greek and punctuation homoglyphs, each paired with their ASCII equivalents.
_LOOKALIKES = (
    ("аВсСԁеЕһНіІјЈКМоОрРѕЅТхХуА", "aBcCdeEhHiIjJKMoOpPsSTxXyA"),
    ("αΑΒΕΖΗιΙΚΜνΝοΟρΡΤυΥΧ", "aABEZHiIKMvNoOpPTuYX"),
    ("‐‑‒–—−。·", "------.."),
)
# The soft hyphen, and zero-width spaces and joiners.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_NOT_LATIN = re.compile("[^\x00-\x7fÀ-ÿ]")
_DIGIT_NAME = "|".join(_DIGIT_NAMES)
_SPELLED_DIGIT = re.compile(
    rf"\b(?:({_DIGIT_NAME})\b(?:[ ,-]{{1,2}}(?=(?:{_DIGIT_NAME})\b))?"
    rf"|plus (?=[0-9]|(?:{_DIGIT_NAME})\b))",
    re.IGNORECASE | re.ASCII,
)

_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot "
_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ |(?-i:(?<=[a-z0-9]) AT (?=[a-z0-9]))"
# A plain "at" is a common word, so match it only when an obfuscated dot follows.
_PLAIN_AT = rf" at (?=[a-z0-9.-]{{0,252}}[a-z0-9](?:{_DOT}))"
_SEPARATOR = re.compile(f"({_DOT})|{_AT}|{_PLAIN_AT}", re.IGNORECASE | re.ASCII)

# Complete card numbers (contiguous or in groups of four digits) and IP addresses.
_CARD_OR_IP_NUMBER = re.compile(
    r"(?<![0-9.-])(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
    r"(?![0-9])"
)
_SPACE_BETWEEN_DIGITS = re.compile("(?<=[0-9]) [0-9]")

# Prefilter in RE2 syntax that matches every text a transducer would edit.
OBFUSCATION_PREFILTER = (
    rf"[^\x00-\x7f\x{{c0}}-\x{{ff}}]| @ | AT |[0-9] [0-9]"
    rf"|(?i)\b(?:{_DIGIT_NAME}|plus|dot)\b|[\[({{<] ?(?:at|[@.]) ?[\])}}>]"
)


class RewrittenText:
    """The ``text`` produced by applying sorted edits, with an offset mapping back to the source."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        parts, source_end, output_end = [], 0, 0
        for start, end, replacement in edits:
            parts += source[source_end:start], replacement
            self._starts.append(output_end + start - source_end)
            source_end = end
            output_end = self._starts[-1] + len(replacement)
            self._edits.append((start, end, output_end))
        self.text = "".join(parts) + source[source_end:]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        if n_edits := bisect_right(self._starts, offset):
            start, end, output_end = self._edits[n_edits - 1]
            if offset < output_end:
                return start, end
            offset += end - output_end
        return offset, offset + 1


def build_transducers() -> tuple[Transducer, ...]:
    """Return the homoglyph, separator, spelled-digit and adjacent-number transducers in run order."""
    return (
        partial(_normalize_characters, _build_homoglyph_map()),
        _normalize_separators,
        _normalize_digits,
        _split_adjacent_numbers,
    )


def _build_homoglyph_map() -> dict[str, str]:
    """Map homoglyphs, Unicode digits and NFKC equivalents to ASCII; drop invisible characters."""
    homoglyph_map = dict.fromkeys(_INVISIBLE_CHARS, "")
    for character in map(chr, range(0x80, 0x20000)):
        normalized = unicodedata.normalize("NFKC", character)
        if character.isdecimal():
            homoglyph_map[character] = str(unicodedata.decimal(character))
        elif normalized.isascii():
            homoglyph_map[character] = normalized
    for homoglyphs, ascii_chars in _LOOKALIKES:
        homoglyph_map.update(zip(homoglyphs, ascii_chars, strict=True))
    return homoglyph_map


def _normalize_characters(homoglyph_map: dict[str, str], text: str) -> Iterator[Edit]:
    for match in _NOT_LATIN.finditer(text):
        if match[0] in homoglyph_map:
            yield *match.span(), homoglyph_map[match[0]]


def _normalize_separators(text: str) -> Iterator[Edit]:
    for match in _SEPARATOR.finditer(text):
        yield *match.span(), "." if match[1] else "@"


def _normalize_digits(text: str) -> Iterator[Edit]:
    for match in _SPELLED_DIGIT.finditer(text):
        yield *match.span(), (
            str(_DIGIT_NAMES.index(match[1].lower())) if match[1] else "+"
        )


def _split_adjacent_numbers(text: str) -> Iterator[Edit]:
    """Split space-separated numbers with a newline so they are not parsed as one invalid number."""
    spans = (match.span() for match in _CARD_OR_IP_NUMBER.finditer(text))
    boundaries = {pos for start, end in spans for pos in (start - 1, end)}
    return (
        (pos, pos + 1, "\n")
        for pos in sorted(boundaries)
        if _SPACE_BETWEEN_DIGITS.match(text, pos)
    )
