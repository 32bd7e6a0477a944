"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from shelfcast.errors import ConfigurationError

# Field numbers and enum values from the public SentencePiece protobuf schema.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
WHITESPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACE = 4
ESCAPE_WHITESPACE = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BPE = 2

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry, with space markers replaced by plain spaces. Higher-scoring merges are applied first."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no text normalisation. Token ids are indices into ``pieces``."""

    pieces: list[Piece]
    adds_leading_space: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model. Raise ``ConfigurationError`` for unsupported models, which would encode wrongly."""
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in _fields(content)
            if field_number == PIECES
        ]
        sections = dict(_fields(content))
        trainer, normalizer, denormalizer = (
            dict(_fields(sections.get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER, DENORMALIZER)
        )
        checks = {
            "is not a BPE model": trainer.get(MODEL_TYPE) != BPE,
            "has no byte fallback": not trainer.get(BYTE_FALLBACK),
            "puts spaces after words": trainer.get(WHITESPACE_AS_SUFFIX),
            "rewrites characters": normalizer.get(CHARACTER_MAP)
            or denormalizer.get(CHARACTER_MAP),
            "removes white space": normalizer.get(REMOVE_EXTRA_WHITESPACE, True),
            "does not mark spaces": not normalizer.get(ESCAPE_WHITESPACE, True),
            "has user-defined or unused pieces": any(
                piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
            ),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ConfigurationError(
                f"this SentencePiece model is not supported: it {', '.join(errors)}"
            )
        unknown_surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
        return cls(pieces, bool(normalizer.get(DUMMY_PREFIX, True)), unknown_surface)

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that the piece decodes to."""
        if piece.kind == BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        return (
            {CONTROL: "", UNKNOWN: self.unknown_surface}
            .get(piece.kind, piece.text)
            .encode()
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields[PIECE_TEXT].decode().replace(SPACE_MARKER, " "),
        score,
        fields.get(PIECE_KIND, NORMAL),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
