"""Byte-level BPE encoding and decoding from a file of merge ranks."""

from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, when

from fleetvitals.llm.arrays import (
    PieceCache,
    binary_array,
    sizes_to_offsets,
    flatten_binary,
    flatten_lists,
    in_sections,
    list_array,
    split_batches,
    stretches,
)
from fleetvitals.llm.frames import (
    doc_id,
    with_arrow_batch_limit,
    broadcast_with_code,
    text_or_empty,
)
from fleetvitals.llm.pretokenize import PreTokenizer

WINDOW_BYTES = 512


def encode_texts(
    docs_df: DataFrame, ranks_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text` and return `doc_id`, the token `ids` and their starting byte `offsets` for each input row.

    No special tokens are used. With `round_trip`, the same task also decodes the ids into `decoded` bytes.
    Null text is treated as empty and has no tokens. Very long text is encoded exactly, even without whitespace,
    using about 20 times its size in memory. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    codec = broadcast_with_code(docs_df.sparkSession, ByteBpe(read_ranks(ranks_file)))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = codec.value.encode(batch["text"])
            decoded = {"decoded": codec.value.decode(ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "offsets": offsets, **decoded}
            )

    schema = "doc_id long, ids array<int>, offsets array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return (
        with_arrow_batch_limit(docs_df)
        .select(doc_id(), text_or_empty())
        .mapInArrow(encode_batches, schema)
    )


def decode_ids(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of each row's `ids`, or null if `ids` is null or has an invalid id."""
    ranks = read_ranks(ranks_file)
    codec = broadcast_with_code(encoded_df.sparkSession, ByteBpe(ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in stretches(batch["ids"].value_lengths().to_numpy(), 1 << 20):
                yield batch[chunk].drop_columns("ids").append_column(
                    "decoded", codec.value.decode(batch["ids"][chunk])
                )

    is_valid = forall("ids", lambda token_id: token_id.between(0, len(ranks) - 1))
    ids = when(is_valid, col("ids")).otherwise(F.array())
    validated_df = encoded_df.select(
        doc_id(), is_valid.alias("valid"), ids.alias("ids")
    )
    decoded_df = validated_df.mapInArrow(
        decode_batches, "doc_id long, valid boolean, decoded binary"
    )
    return decoded_df.select(
        "doc_id", when(col("valid"), col("decoded")).alias("decoded")
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file in which each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


def merge_pairs(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Encode a piece by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies.

    Parts form a linked list indexed by byte offset and candidate pairs are kept in a heap, so this is O(n log n).
    """
    size, get_rank = len(piece), ranks.get
    part_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if part_end[start] != middle or part_end[middle] != end:
            continue
        part_end[start], part_end[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(piece[start : part_end[end]])) is not None:
            heappush(heap, (rank, start, end, part_end[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(part_end[:size]) if end]


def merge_in_windows(
    ranks: dict[bytes, int],
    tokens: list[bytes],
    piece: bytes,
    window_bytes: int = WINDOW_BYTES,
) -> array:
    """Encode a piece of any length by applying `merge_pairs` to one window at a time.

    Concatenating two encoded segments gives the encoding of the whole if the two tokens at their boundary are
    unchanged when re-encoded on their own. Each window is therefore encoded together with the last few tokens
    before it, and this overlap is doubled until the condition holds.
    """
    ids = array("i")
    cached_merge = lru_cache(maxsize=256)(partial(merge_pairs, ranks))
    for start in range(0, len(piece), window_bytes):
        overlap = 4
        while True:
            prefix_len = max(len(ids) - overlap, 0)
            new_ids = cached_merge(
                b"".join(tokens[token_id] for token_id in ids[prefix_len:])
                + piece[start : start + window_bytes]
            )
            if not prefix_len or cached_merge(
                tokens[ids[prefix_len - 1]] + tokens[new_ids[0]]
            ) == [ids[prefix_len - 1], new_ids[0]]:
                break
            overlap *= 2
        ids[prefix_len:] = array("i", new_ids)
    return ids


def _encode_pieces(
    ranks: dict[bytes, int], tokens: list[bytes], pieces: list[bytes]
) -> Iterator[bytes]:
    for piece in pieces:
        if piece in ranks or len(piece) <= WINDOW_BYTES:
            yield array(
                "i", [ranks[piece]] if piece in ranks else merge_pairs(ranks, piece)
            ).tobytes()
        else:
            yield merge_in_windows(ranks, tokens, piece).tobytes()


class ByteBpe:
    """Byte-level BPE codec for Arrow text arrays. Ranks must be contiguous from 0 and include every single byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps")
        tokens = sorted(ranks, key=ranks.get)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._token_bytes = np.array([len(token) for token in tokens], np.int32)
        self._splitter = PreTokenizer()
        self._pieces = PieceCache(partial(_encode_pieces, ranks, tokens))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the byte offsets at which the tokens start."""
        ids = []
        offsets = []
        token_counts = np.zeros(len(texts), np.int64)
        bytes_processed = 0
        _, text_offsets = flatten_binary(texts)
        for sections, text_indices in in_sections(texts):
            data, section_offsets = flatten_binary(sections)
            piece_offsets = self._splitter.piece_bounds(sections)
            batch_ids, id_offsets = self._pieces.ids(binary_array(data, piece_offsets))
            section_counts = np.diff(
                id_offsets[np.searchsorted(piece_offsets, section_offsets)]
            )
            lengths = self._token_bytes[batch_ids]
            text_starts = (text_offsets[text_indices] - bytes_processed).astype(
                np.int32
            )
            ids.append(batch_ids)
            offsets.append(
                np.cumsum(lengths, dtype=np.int32)
                - lengths
                - np.repeat(text_starts, section_counts)
            )
            np.add.at(token_counts, text_indices, section_counts)
            bytes_processed += len(data)
        return list_array(np.hstack(ids), sizes_to_offsets(token_counts)), list_array(
            np.hstack(offsets), sizes_to_offsets(token_counts)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids, id_offsets = flatten_lists(ids)
        data, token_offsets = flatten_binary(self._tokens.take(flat_ids))
        return binary_array(data, token_offsets[id_offsets])
