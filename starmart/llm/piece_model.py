"""Load the vocabulary from a SentencePiece protobuf model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary whose pieces use plain spaces in place of ``SPACE_MARK``.

    Attributes:
        ids: The token id of each normal piece.
        scores: The merge priority of each piece. Higher scores are merged first.
        byte_ids: The byte fallback ids, used for out-of-vocabulary characters.
        surfaces: The bytes that each id decodes to.
        dummy_prefix: Whether a space is prepended to each text.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: tuple[bytes, ...]
    dummy_prefix: bool


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model from a local file.

    It must be a BPE model with byte fallback, no text normalisation, and no user-defined or unused
    pieces. Other models are rejected because their encoding would not be reproduced exactly.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALISER)
    )
    requirements = {
        "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "mark spaces before words": (
            normaliser.get(_ESCAPE_SPACES, 1) and not trainer.get(_SPACE_AS_SUFFIX)
        ),
        "leave text unnormalised": (
            not normaliser.get(_CHARACTER_MAP)
            and not normaliser.get(_SQUEEZE_SPACES, 1)
        ),
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"{path} must {' and '.join(unmet)}")

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for token_id, piece in enumerate(
        dict(_iter_protobuf_fields(body)) for n, body in fields if n == _PIECE
    ):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        kind = piece.get(_KIND, _NORMAL)
        if kind == _NORMAL:
            ids[text], scores[text] = token_id, piece.get(_SCORE, 0.0)
            surfaces.append(text.encode())
        elif kind == _BYTE:
            surfaces.append(bytes.fromhex(text.removeprefix("<0x").removesuffix(">")))
            byte_ids[surfaces[-1][0]] = token_id
        elif kind == _UNKNOWN:
            surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
        elif kind == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(f"{path} has the user-defined or unused piece {text!r}")
    dummy_prefix = bool(normaliser.get(_DUMMY_PREFIX, 1))
    return PieceModel(ids, scores, byte_ids, tuple(surfaces), dummy_prefix)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("this is not a SentencePiece model")
        yield field_number, readers[wire_type]()
