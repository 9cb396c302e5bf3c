"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def cumulative_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Attributes:
        data: Concatenated bytes of the texts.
        offsets: Start offset of each text in ``data``, followed by the final end offset.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word.
        codes: Each word's index in ``vocabulary``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into non-empty words on any of the ASCII ``separators``."""
        data, offsets = to_byte_buffers(texts)
        content = data.tobytes()
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(content.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        words = from_byte_buffers(
            content.translate(None, separators), cumulative_offsets(ends - starts)
        )
        encoded = words.view(pa.string()).dictionary_encode()
        return cls(
            data, offsets, starts, ends, encoded.indices.to_numpy(), encoded.dictionary
        )

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(cumulative_offsets(mask)[self.bounds])

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that fits within one text."""
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        return np.flatnonzero(remaining >= length)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_bytes = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero(is_continuation_byte(self.data))
        text_starts = self.offsets[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                continuations.searchsorted(byte_offsets)
                - continuations.searchsorted(text_starts)
            )
        )

    def folded(self, form: str, strip_pattern: str) -> "Words":
        """Lowercase the words, first normalizing non-ASCII ones and removing ``strip_pattern``.

        The pattern applies only to non-ASCII words. Words that become empty are dropped.
        """
        is_non_ascii = pc.invert(pc.string_is_ascii(self.vocabulary))
        normalized = pc.utf8_normalize(self.vocabulary.filter(is_non_ascii), form)
        cleaned = pc.replace_substring_regex(normalized, strip_pattern, "")
        vocabulary = pc.utf8_lower(
            pc.replace_with_mask(self.vocabulary, is_non_ascii, cleaned)
        )
        non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        starts = self.starts[non_empty]
        ends = self.ends[non_empty]
        codes = self.codes[non_empty]
        return replace(
            self, starts=starts, ends=ends, codes=codes, vocabulary=vocabulary
        )


def combine(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on their order."""
    columns = iter(columns)
    result = next(columns) + np.uint64(seed)
    for column in columns:
        result *= HASH_MULTIPLIER
        result += column
    result ^= result >> 32
    result *= HASH_MULTIPLIER
    return result ^ (result >> 32)


def window_hashes(
    hashes: np.ndarray, shifts: Sequence[int], seed: int = 0
) -> np.ndarray:
    """For each word, hash the words at relative offsets ``shifts``, ignoring text boundaries."""
    padded = np.pad(hashes, (0, max(shifts)))
    return combine((padded[shift : shift + len(hashes)] for shift in shifts), seed)


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to nonzero 32-bit values. Zero is reserved as the "no word" sentinel."""
    return np.maximum(hashes.astype(np.uint32), 1).view(np.int32)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
