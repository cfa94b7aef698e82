"""Encode texts with two tokenizers and align their tokens into groups that cover the same bytes.

Tokenizer A is a byte-level BPE from the `tokenizers` library; B is a SentencePiece BPE with byte fallback. No merge
can cross a byte pair that occurs in neither vocabulary, so texts are split there into pieces that can be cached.

A text's tokens are stored as *codes*, group by group, with A's tokens before B's. A code is twice the token ID
(B's IDs are offset by A's vocabulary size), plus one if the token is its tokenizer's last in the group.
"""

from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetvitals.functions.text import WHITE_SPACE
from fleetvitals.llm.arrays import (
    PieceCache,
    binary_array,
    sizes_to_offsets,
    flatten_binary,
)

# The tokenizers use over 100x their input size in memory, so long pieces are encoded in windows of this size.
WINDOW_BYTES = 1 << 14

# Bytes that a byte-level vocabulary represents as themselves. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# SentencePiece's symbol for a space.
_SPACE_MARKER = "▁"
# Lookup table indexed by a character's last two bytes: whether it may be non-ASCII whitespace.
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(char.encode()[-2:]) for char in WHITE_SPACE if not char.isascii()],
).reshape(256, 256)
_PROBE_TEXT = "It's  ﬁne,\n\n we'll SEE 1234 Ｚ… "


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable, start=256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [token.translate(code_point_to_byte).encode("latin-1") for token in tokens]


def _sentencepiece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(len(model))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in pieces
    ]


class TokenizerPair:
    """Tokenizers A and B, loaded into memory so that executors do not need access to their files.

    `twin` maps each A token ID to the B token ID with the same bytes, or -1 if there is none. Tokenizers that
    modify their input, for example by normalising it, are rejected.
    """

    def __init__(self, a_path: str, b_path: str) -> None:
        self._a_json = Path(a_path).read_text(encoding="utf-8")
        self._b_proto = Path(b_path).read_bytes()
        a_tokens = _byte_level_tokens(self._a)
        b_tokens = _sentencepiece_tokens(self._b)
        self.a_size = len(a_tokens)
        self.b_size = len(b_tokens)
        # On duplicates the last ID wins: a character's regular token, which the encoder uses, follows its fallback byte.
        b_token_to_id = {token: token_id for token_id, token in enumerate(b_tokens)}
        self.twin = np.array([b_token_to_id.get(token, -1) for token in a_tokens])

        self._tokens = pa.array(a_tokens + b_tokens, pa.large_binary())
        self._token_bytes = np.diff(flatten_binary(self._tokens)[1]).astype(np.int32)
        formats = [(self.a_size, ",|"), (self.b_size, ",;")]
        code_strings = [
            f"{token_id}{sep}"
            for size, seps in formats
            for token_id in range(size)
            for sep in seps
        ]
        self._written = pa.array(code_strings, pa.large_string())
        self._may_cut = self._separable_bytes()
        self._check_piecewise_encoding(f"{a_path} or {b_path}")

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_a", "_b", "_cache")
        }

    def piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of all pieces in the flattened bytes of a batch of texts."""
        is_piece_start = np.zeros(len(data) + 1, bool)
        is_piece_start[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_piece_start[2:] &= ~_IS_MULTIBYTE_SPACE_SUFFIX[data[:-1], data[1:]]
        is_piece_start[text_offsets] = True
        return np.flatnonzero(is_piece_start)

    def codes(
        self, data: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened codes and per-piece offsets. A piece that does not round-trip has no codes."""
        return self._cache.ids(binary_array(data, piece_offsets))

    def whole_groups(self, codes: np.ndarray, chunk_size: int) -> list[slice]:
        """Split codes at group boundaries into slices of about `chunk_size`."""
        is_group_end = (codes >= 2 * self.a_size) & (codes & 1).astype(bool)
        splits = {
            pos + int(is_group_end[pos:].argmax()) + 1
            for pos in range(chunk_size, len(codes), chunk_size)
        }
        return [
            slice(start, stop)
            for start, stop in pairwise(sorted({0, *splits, len(codes)}))
        ]

    def written(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Serialise codes as `a1,a2|b1;a3|b2,b3;` and return the bytes and per-code offsets."""
        return flatten_binary(self._written.take(codes))

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._a_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b_proto)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(
            lambda pieces: (
                codes
                for batch in batched(pieces, 1024)
                for codes in self._encode(batch)
            )
        )

    def _separable_bytes(self) -> np.ndarray:
        """Build a (byte, next byte) lookup table of where a text can be split without changing its tokens."""
        data, offsets = flatten_binary(self._tokens)
        interior = np.setdiff1d(np.arange(len(data)), offsets)
        can_split = np.ones((256, 256), bool)
        can_split[data[interior - 1], data[interior]] = False
        # Never split a UTF-8 character. A's pre-tokenizer regex depends on what follows whitespace or precedes "'".
        can_split[:, 0x80:0xC0] = can_split[:, ord("'")] = False
        can_split[[ord(char) for char in WHITE_SPACE if char.isascii()]] = False
        return can_split

    def _check_piecewise_encoding(self, paths: str) -> None:
        data = np.frombuffer(f" {_PROBE_TEXT}".encode(), np.uint8)
        ids = (
            self.codes(data, self.piece_bounds(data, np.array([0, len(data)])))[0] >> 1
        )
        piecewise = (
            ids[ids < self.a_size].tolist(),
            (ids[ids >= self.a_size] - self.a_size).tolist(),
        )
        if piecewise != (
            self._a.encode(f" {_PROBE_TEXT}", add_special_tokens=False).ids,
            self._b.encode(_PROBE_TEXT),
        ):
            raise ValueError(
                f"{paths} does not keep the bytes of a text, so its tokens cannot be aligned"
            )

    def _encode(self, pieces: tuple[bytes, ...]) -> Iterator[bytes]:
        """Yield each piece's codes as bytes. Bisect the batch if a piece is too long or does not round-trip."""
        a_ids = b_ids = None
        if len(pieces) == 1:
            a_ids, b_ids = (
                self._in_windows(encode, pieces[0])
                for encode in (self._a_numbers, self._b_numbers)
            )
        elif max(map(len, pieces)) <= WINDOW_BYTES:
            a_ids = self._a_numbers(pieces)
            b_ids = self._b_numbers(pieces)
        if a_ids is not None and b_ids is not None:
            yield from self._grouped(
                a_ids, b_ids, sizes_to_offsets([len(piece) for piece in pieces])
            )
        elif len(pieces) == 1:
            yield b""
        else:
            yield from self._encode(pieces[: len(pieces) // 2])
            yield from self._encode(pieces[len(pieces) // 2 :])

    def _in_windows(
        self, encode: Callable[[tuple[bytes]], np.ndarray | None], piece: bytes
    ) -> np.ndarray | None:
        """Encode a piece of any length in overlapping windows, growing the overlap until its first token matches.

        Every adjacent token pair is then adjacent in some window, which in BPE holds only for the correct encoding.
        """
        ids, consumed, overlap = array("i"), 0, 8
        while consumed < len(piece):
            n_kept = max(len(ids) - overlap, 0)
            start = consumed - int(self._token_bytes[ids[n_kept:].tolist()].sum())
            if piece[start] & 0xC0 == 0x80:
                overlap += 1 + overlap // 16
                continue
            window = (
                piece[start : consumed + max(WINDOW_BYTES, consumed - start)]
                .decode(errors="ignore")
                .encode()
            )
            if (window_ids := encode((window,))) is None:
                return None
            if n_kept and window_ids[0] != ids[n_kept]:
                overlap *= 2
            else:
                ids[n_kept:], consumed, overlap = (
                    array("i", window_ids.tobytes()),
                    start + len(window),
                    8,
                )
        return np.frombuffer(ids, np.int32)

    def _a_numbers(self, pieces: tuple[bytes, ...]) -> np.ndarray | None:
        encoding = self._a.encode(
            [piece.decode() for piece in pieces],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        return ids if self._spells(ids, b"".join(pieces)) else None

    def _b_numbers(self, pieces: tuple[bytes, ...]) -> np.ndarray | None:
        """Encode with B. Line feeds never merge, so they isolate pieces from each other and from the prefix space."""
        lines = b"\n" + b"\n".join(pieces)
        ids = np.array(self._b.encode(lines.decode()), np.int32) + self.a_size
        line_feed_ends = sizes_to_offsets([len(piece) + 1 for piece in pieces])[:-1] + 2
        is_line_feed = np.isin(np.cumsum(self._token_bytes[ids]), line_feed_ends)
        return ids[~is_line_feed][1:] if self._spells(ids, b" " + lines) else None

    def _spells(self, ids: np.ndarray, text: bytes) -> bool:
        return flatten_binary(self._tokens.take(ids))[0].tobytes() == text

    def _grouped(
        self, a_ids: np.ndarray, b_ids: np.ndarray, piece_offsets: np.ndarray
    ) -> Iterator[bytes]:
        a_ends, b_ends = (
            np.cumsum(self._token_bytes[ids], dtype=np.int32) for ids in (a_ids, b_ids)
        )
        end_counts = np.zeros(piece_offsets[-1] + 1, np.uint8)
        end_counts[a_ends] += 1
        end_counts[b_ends] += 1
        a_is_last = end_counts[a_ends] == 2
        b_is_last = end_counts[b_ends] == 2
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(mask), prepend=-1)
                for mask in (a_is_last, b_is_last)
            ]
        )
        is_b = np.repeat(np.tile([False, True], len(group_sizes)), group_sizes.ravel())
        codes = np.empty(len(is_b), np.int32)
        codes[~is_b], codes[is_b] = 2 * a_ids + a_is_last, 2 * b_ids + b_is_last
        offsets = sum(
            np.searchsorted(ends, piece_offsets.astype(np.int32), "right")
            for ends in (a_ends, b_ends)
        )
        return (
            codes[start:stop].tobytes() for start, stop in pairwise(offsets.tolist())
        )
