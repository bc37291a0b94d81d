"""Encode text to SentencePiece token ids and decode them back. Each operation is a single scan with no shuffle."""

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)
from spendtrail.llm.texts import select_id_and_bytes, map_slices
from spendtrail.llm.transducer import PieceTransducer

# The text SentencePiece emits when decoding the unknown token.
_UNKNOWN_TEXT = " ⁇ ".encode()
# Approximate size limit and per-entry overhead, in bytes, of each task's cache of encoded segments.
_MEMORY_BYTES, _BYTES_PER_ENTRY = 100_000_000, 120


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text using the shortest path through the model's transducer, without BOS or EOS tokens.

    Returns one row per input row with `doc_id`, `token_ids`, `n_tokens` and `round_trips`, which is true if decoding
    reproduces the original text. It is false only when normalisation is lossy: the text contains a literal
    `SPACE_MARK`, or extra spaces are removed.

    Null and empty texts produce no tokens. Control token strings are treated as plain text. Rows are encoded
    independently, so null and duplicate `doc_id` values pass through. Empty input returns an empty DataFrame.
    """
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = encoder(batch["text"].to_pylist())
        return [
            batch["doc_id"],
            ids,
            ids.value_lengths(),
            pc.equal(decoder(ids), batch["text"]),
        ]

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trips boolean"
    return map_slices(select_id_and_bytes(docs), encode_batch, schema)


def decode_token_ids(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array returns null.

    Control tokens are dropped, null and unknown ids decode to ` ⁇ `, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = _Decoder(model)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder(ids)

    return F.make_valid_utf8(decode(token_ids).cast("string"))


class _Encoder:
    """Splits texts into segments at boundaries that no piece can span, and encodes each distinct segment once.

    Every path returns to the transducer's start state at such a boundary, so concatenating the shortest paths of the
    segments gives the shortest path of the full text.
    """

    def __init__(self, model: PieceModel):
        self._transducer = PieceTransducer(model)
        self._lead = b" " * model.adds_space
        self._squeezes = model.squeezes_spaces
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        normal_pieces = (piece.text for piece in model.pieces if piece.kind == NORMAL)
        for pair in {pair for text in normal_pieces for pair in zip(text, text[1:])}:
            left_chars, right_chars = (
                {character, character.replace(SPACE_MARK, " ")} for character in pair
            )
            for left in left_chars:
                can_split[
                    left.encode()[-1], [right.encode()[0] for right in right_chars]
                ] = False
        self._may_cut = can_split.ravel()

    def __call__(self, texts: list[bytes]) -> pa.ListArray:
        if self._squeezes:
            texts = [re.sub(b"  +", b" ", text).strip(b" ") for text in texts]
        texts = [text and self._lead + text for text in texts]
        text_offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        ).dictionary_encode()
        encoded_segments = [
            self._known.get(segment) or self._search(segment)
            for segment in segments.dictionary.to_pylist()
        ]
        packed_ids = pa.array(encoded_segments, pa.large_binary()).take(
            segments.indices
        )
        token_offsets = (
            np.r_[0, np.cumsum(pc.binary_length(packed_ids).to_numpy())] // 4
        )
        ids = np.frombuffer(packed_ids.buffers()[2] or b"", np.int32, token_offsets[-1])
        return pa.ListArray.from_arrays(
            token_offsets[np.searchsorted(segment_offsets, text_offsets)], ids
        )

    def _search(self, segment: bytes) -> bytes:
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = array(
            "i", self._transducer.shortest_path(segment.decode(errors="replace"))
        ).tobytes()
        self._known[segment] = ids
        self._known_bytes += _BYTES_PER_ENTRY + len(segment) + len(ids)
        return ids


class _Decoder:
    """Inverts the transducer with a lookup table, since each token id maps to exactly one byte sequence."""

    def __init__(self, model: PieceModel):
        pieces = [*model.pieces, Piece("", kind=UNKNOWN)]
        self._spellings = pa.array(
            [_piece_to_bytes(piece) for piece in pieces], pa.binary()
        )
        self._adds_space = model.adds_space

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
        )
        return (
            pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
            if self._adds_space
            else texts
        )


def _piece_to_bytes(piece: Piece) -> bytes:
    if piece.kind == NORMAL:
        return piece.text.replace(SPACE_MARK, " ").encode()
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return _UNKNOWN_TEXT if piece.kind == UNKNOWN else b""
