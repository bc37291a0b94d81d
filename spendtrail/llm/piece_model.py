"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# Enum values from the SentencePiece protobuf schema: piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
# The meta symbol that represents a space inside a piece.
SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in `PieceModel.pieces`."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary and its normaliser settings (`adds_space` and `squeezes_spaces`).

    Scores are merge priorities if `is_bpe` is true, and log-probabilities otherwise.
    """

    pieces: list[Piece]
    is_bpe: bool
    adds_space: bool = True
    squeezes_spaces: bool = False


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model from a local file on the driver.

    Raises ValueError for models whose encoding cannot be reproduced exactly: those without byte fallback, or with
    user-defined or unused pieces, a character map, unescaped whitespace, or whitespace treated as a suffix.
    """
    fields = list(_fields(Path(path).read_bytes()))
    entries = (
        dict(_fields(value)) for field_number, value in fields if field_number == 1
    )
    pieces = [
        Piece(entry[1].decode(), entry.get(2, 0.0), entry.get(3, NORMAL))
        for entry in entries
    ]
    trainer_spec, normaliser_spec = (
        dict(_fields(dict(fields).get(field_number, b""))) for field_number in (2, 3)
    )
    model_type = trainer_spec.get(3, _UNIGRAM)
    whitespace_as_suffix = trainer_spec.get(24, 0)
    character_map, add_dummy_prefix, remove_extra_whitespace, escape_whitespace = (
        normaliser_spec.get(2),
        *(normaliser_spec.get(n, 1) for n in (3, 4, 5)),
    )

    piece_types = [piece.kind for piece in pieces]
    if (
        model_type not in (_UNIGRAM, _BPE)
        or piece_types.count(BYTE) != 256
        or USER_DEFINED in piece_types
        or UNUSED in piece_types
    ):
        raise ValueError(
            f"{path} must be a BPE or unigram model with byte fallback and only ordinary pieces"
        )
    if character_map or whitespace_as_suffix or not escape_whitespace:
        raise ValueError(
            f"The normaliser of {path} does more than add, squeeze and mark spaces before words"
        )
    return PieceModel(
        pieces,
        model_type == _BPE,
        bool(add_dummy_prefix),
        bool(remove_extra_whitespace),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message with varint, float and length-delimited fields."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (2, 5):
            size = read_varint() if wire_type == 2 else 4
            payload, offset = message[offset : offset + size], offset + size
            yield field_number, (
                payload if wire_type == 2 else struct.unpack("<f", payload)[0]
            )
        else:
            raise ValueError("This is not a SentencePiece model")
