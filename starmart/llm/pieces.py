"""Encode documents as SentencePiece token ids and decode them back to text.

BPE repeatedly merges the highest-scoring adjacent pair. The result is the unique segmentation in
which all adjacent pieces are *compatible*: re-encoding their concatenation gives the same two
pieces. A text can therefore be tokenized left to right instead, trying the longest piece first and
backtracking when no compatible piece follows.

No merge crosses a byte pair that does not occur in any piece. Texts are first split into chunks at
these boundaries, and each task encodes a distinct chunk only once.
"""

import re
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, replace, when

from starmart.llm.documents import (
    BroadcastModel,
    bounded_batches,
    map_batches,
    sanitized_text,
)
from starmart.llm.piece_model import SPACE_MARK, PieceModel
from starmart.llm.words import is_continuation_byte, from_byte_buffers, to_byte_buffers

_CHUNK_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 17
_MAX_CACHED_CHUNK_LENGTH = 64
_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its full text, without BOS or EOS tokens.

    Returns one row per input row, regardless of id. Null or empty text produces no tokens. Merges
    with equal scores are applied left to right. Other columns are ignored, and empty input returns
    an empty result.
    """
    return _encode_batches(
        docs, model, "doc_id long, ids array<int>", lambda columns: columns
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids`` and their decoded ``text``.

    Returns one row per input row. A null array is treated as empty, and null elements and control
    tokens produce no text. Each invalid UTF-8 byte becomes U+FFFD. An out-of-range token id raises
    an error. Other columns are ignored, and empty input returns an empty result.
    """
    ids = coalesce(encoded["ids"].cast("array<int>"), F.array())
    ids_df = encoded.select(encoded["doc_id"].cast("long"), ids.alias("ids"))
    decode = _build_decoder(encoded.sparkSession, model)
    return map_batches(
        ids_df, decode, _DECODED_SCHEMA, partial(bounded_batches, column="ids")
    )


def round_trip_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    return _encode_batches(
        docs, model, _DECODED_SCHEMA, _build_decoder(docs.sparkSession, model)
    )


def _encode_batches(
    docs: DataFrame, model: PieceModel, schema: str, postprocess: Callable
) -> DataFrame:
    text = replace(sanitized_text(docs), lit(SPACE_MARK), lit(" "))
    prefix = when(docs["text"] != "", " " * model.dummy_prefix).otherwise("")
    texts = docs.select(docs["doc_id"].cast("long"), concat(prefix, text).alias("text"))
    encoder = BroadcastModel(docs.sparkSession, BacktrackingEncoder(model))

    def encode(batch: pa.RecordBatch) -> dict:
        return postprocess(
            {"doc_id": batch["doc_id"], "ids": encoder.value.encode(batch["text"])}
        )

    return map_batches(texts, encode, schema)


def _build_decoder(spark: SparkSession, model: PieceModel) -> Callable:
    has_prefix = np.zeros(len(model.surfaces), bool)
    has_prefix[
        [token_id for piece, token_id in model.ids.items() if piece[0] == " "]
    ] = model.dummy_prefix
    return partial(
        _decode_batch,
        spark.sparkContext.broadcast((pa.array(model.surfaces), has_prefix)),
    )


def _decode_batch(tables: Broadcast, batch: pa.RecordBatch | dict) -> dict:
    surfaces, has_prefix = tables.value
    ids = batch["ids"].flatten()
    list_offsets = batch["ids"].offsets.to_numpy()
    data, offsets = to_byte_buffers(surfaces.take(ids).fill_null(b""))
    text_offsets = offsets[list_offsets - list_offsets[0]]
    starts = text_offsets[:-1].copy()
    ends = text_offsets[1:]
    non_empty = starts < ends
    first_ids = ids.take(offsets.searchsorted(starts[non_empty], side="right") - 1)
    starts[non_empty] += has_prefix[first_ids.to_numpy()]
    # Control tokens produce no text, but a multi-byte character must not span one.
    control_offsets = offsets[1:][np.diff(offsets) == 0]

    def decode_text(start: int, end: int) -> str:
        bounds = (
            start,
            *control_offsets[slice(*control_offsets.searchsorted([start, end]))],
            end,
        )
        return "".join(
            _decode_utf8(data[low:high].tobytes()) for low, high in pairwise(bounds)
        )

    return {
        "doc_id": batch["doc_id"],
        "ids": batch["ids"],
        "text": list(map(decode_text, starts, ends)),
    }


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


class BacktrackingEncoder:
    """A batch BPE encoder with bounded caches. Texts must already include the dummy prefix."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._cached_ids = lru_cache(_CHUNK_CACHE_SIZE)(self._ids)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda a, b: self._merge(a + b) == [a, b]
        )

        # Skip unreachable pieces: those that BPE does not produce from their own characters.
        pieces = {piece for piece in model.ids if self._merge(piece) == [piece]}
        self._matcher = ahocorasick.Automaton()
        self._shorter: dict[str, str | None] = {}
        self._neighbours = np.zeros((256, 256), bool)
        for piece in pieces:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._shorter[piece] = next(
                (p for p in prefixes if p in pieces or len(p) == 1), None
            )
            piece_bytes = list(piece.encode())
            self._neighbours[piece_bytes[:-1], piece_bytes[1:]] = True
        self._matcher.make_automaton()

    def __reduce__(self) -> tuple:
        return BacktrackingEncoder, (self._model,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(
            self._neighbours[data[:-1], data[1:]] | is_continuation_byte(data[1:])
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = from_byte_buffers(data, bounds).view(pa.string()).dictionary_encode()
        encoded = [
            (
                self._cached_ids(chunk)
                if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
                else self._ids(chunk)
            )
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, packed_offsets = to_byte_buffers(
            pc.take(pa.array(encoded, pa.binary()), chunks.indices)
        )
        ids = packed.view(np.int32)
        return pa.ListArray.from_arrays(
            packed_offsets[bounds.searchsorted(offsets)] // ids.itemsize, ids
        )

    def _ids(self, chunk: str) -> bytes:
        ids, vocab = array("i"), self._model.ids
        for piece in self._cut(chunk):
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _cut(self, chunk: str) -> list[str]:
        """Split a chunk into compatible pieces.

        At most one compatible sequence ends at each position, so a failed position can be recorded
        in a bitfield and never retried. This keeps the search linear.
        """
        longest = [*chunk, None]
        for last, (offset, piece) in self._matcher.iter(chunk):
            longest[last - offset] = piece
        failed = bytearray(len(chunk) // 8 + 1)
        pieces, position, piece = [], 0, longest[0]
        while piece:
            end = position + len(piece)
            already_failed = failed[end >> 3] >> (end & 7) & 1
            if not already_failed and (
                not pieces or self._compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                position, piece = end, longest[end]
                continue
            while not (piece := self._shorter.get(piece)):
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE to a short text: highest-scoring pair first, leftmost on ties."""
        get_score = self._model.scores.get
        no_merge = -np.inf
        parts = list(text)
        pair_scores = [
            get_score(left + right, no_merge) for left, right in zip(parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) != no_merge:
            index = pair_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], no_merge
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    parts[index] + parts[index + 1], no_merge
                )
        return parts
