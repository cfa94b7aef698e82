"""Pack documents into fixed-length training sequences, in document id order.

Dynamic programming chooses the sequence boundaries that minimize padding plus the penalties for splitting
documents. The sorted corpus is range-partitioned into shards of a few megabytes of text, regardless of document
count, and each shard is packed independently. This adds less than one sequence of padding per shard, out of
hundreds. Shard boundaries depend only on the data, so the result is deterministic across clusters and retries.
"""

from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import attrgetter
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from fleetvitals.llm.arrays import (
    PieceCache,
    binary_array,
    sizes_to_offsets,
    flatten_binary,
    offsets_to_parent_indices,
    split_batches,
    stretches,
)
from fleetvitals.llm.frames import (
    doc_id,
    document_key,
    with_arrow_batch_limit,
    broadcast_with_code,
    text_or_empty,
)

SHARD_BYTES = 4 << 20
# Past this limit, the shard size grows instead of the shard count.
MAX_SHARDS = 1 << 17

# Sampling more keys per shard gives more evenly sized shards.
_SAMPLES_PER_SHARD = 16
# Larger batches have a lower fraction of distinct words, so they need fewer lookups overall.
_TOKENIZE_BATCH_BYTES = 1 << 22
_PLANNED_TOKENS = 1 << 22
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
_IS_SENTENCE_END = np.isin(np.arange(256), list(b"!.?"))
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


class PackingRules(NamedTuple):
    """Packing settings. Penalties are measured in padding tokens; a cut at a document boundary has no penalty."""

    sequence_tokens: int = 2048
    end_id: int = 1  # End-of-document token id, appended to every document.
    sentence_penalty: int = (
        16  # Penalty for a cut between two sentences or lines of a document.
    )
    truncation_penalty: int = 64  # Penalty for a cut inside a sentence.
    unbroken_tokens: int = (
        64  # Interval, in tokens, at which a longer sentence may be cut.
    )


class _Document(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray
    start: int = 0  # Number of tokens preceding `ids` that have already been packed.

    def after(self, count: int) -> "_Document":
        ends = self.sentence_ends[self.sentence_ends > count] - count
        return self._replace(
            ids=self.ids[count:], sentence_ends=ends, start=self.start + count
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    rules: PackingRules = PackingRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack every `text`, returning one row per piece (the part of a document within one sequence).

    Each piece has `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its `sequence_id`,
    its `offset` in that sequence, and its token ids in `tokens` as little-endian 32-bit integers. Every token belongs
    to exactly one piece. Sequence ids increase with document ids but are not contiguous. The tokenizer must drop
    whitespace and split letters from punctuation, so that token ids can be cached per word.

    A null text is treated as empty and produces only the end-of-document token; a very long text spans as many
    sequences as needed. Null ids sort last, ties on id are broken by a hash of the text, and duplicate rows are each
    packed. Other columns are ignored, and empty input returns no rows.
    """
    word_cache = broadcast_with_code(
        docs.sparkSession, _build_word_cache(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, documents in groupby(
            _tokenize_batches(batches, word_cache.value, rules.end_id),
            attrgetter("shard"),
        ):
            yield from _pack_shard(documents, shard << 40, rules)

    keyed_df = with_arrow_batch_limit(docs).select(
        document_key().alias("key"), doc_id(), text_or_empty()
    )
    sharded_df = keyed_df.withColumn("shard", _shard_number(keyed_df, shard_bytes))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = sharded_df.repartitionById(
        num_partitions, (col("shard") % num_partitions).cast("int")
    )
    return (
        partitioned_df.sortWithinPartitions("shard", "key")
        .drop("key")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def find_min_cost_cuts(
    positions: list[int],
    penalties: list[int],
    max_length: int,
    stays_open: bool = False,
) -> list[int]:
    """Return the minimum-cost cuts among ascending `positions`, at most `max_length` apart and including both ends.

    A sequence from i to j costs its padding, max_length - (j - i), plus the penalty at j. Adding each position
    to its cost makes the best predecessor a sliding-window minimum, which is tracked with a monotonic queue.
    If `stays_open` is set, unused space in the last sequence does not count as padding.
    """
    queue = deque([(0, positions[0])])
    prev_cut = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - max_length:
            queue.popleft()
        cost, prev_cut[position] = queue[0]
        cost += max_length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    if stays_open:
        prev_cut[positions[-1]] = min(
            (cost - position, position)
            for cost, position in queue
            if position < positions[-1]
        )[1]
    cuts = [positions[-1]]
    while cuts[-1] != positions[0]:
        cuts.append(prev_cut[cuts[-1]])
    return cuts[::-1]


def _shard_number(keyed_df: DataFrame, shard_bytes: int) -> Column:
    """Return each row's shard: the number of boundary keys <= its `key`. Keys are hash-sampled, weighted by bytes."""
    row_bytes = octet_length("text") + 1
    shard_bytes = max(
        shard_bytes, (keyed_df.agg(F.sum(row_bytes)).first()[0] or 0) // MAX_SHARDS
    )
    bytes_per_sample = lit(max(shard_bytes // _SAMPLES_PER_SHARD, 1))
    sample = keyed_df.where(
        pmod(xxhash64("key"), bytes_per_sample) < row_bytes
    ).groupBy("key.id", "key.check")
    sample = sample.agg(
        F.sum(greatest(row_bytes, bytes_per_sample)).alias("bytes")
    ).toArrow()
    sample = sample.sort_by([("id", "ascending"), ("check", "ascending")])
    shard_starts = [
        shard_slice.start
        for shard_slice in stretches(sample["bytes"].to_numpy(), shard_bytes)[1:]
    ]
    boundary_keys = np.rec.fromarrays(
        [sample[name].to_numpy()[shard_starts] for name in ("id", "check")]
    )

    def lookup_shard(ids: pa.Array, checksums: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundary_keys,
                np.rec.fromarrays([ids.to_numpy(), checksums.to_numpy()]),
                "right",
            )
        )

    return arrow_udf(lookup_shard, "long")("key.id", "key.check")


def _build_word_cache(tokenizer_file: str) -> PieceCache:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    per_word_ids = b"".join(
        _encode_words(tokenizer, [b"One", b"line", b",", b"two", b"lines", b"?!"])
    )
    if (
        array("i", per_word_ids).tolist()
        != tokenizer.encode("One line,  two\nlines?!", add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{tokenizer_file} does not drop white space, so texts cannot be encoded word by word"
        )
    return PieceCache(partial(_encode_words, tokenizer))


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """Yield each word's token ids. Words are encoded in batches, and the ids are split per word by token offset."""
    for word_batch in batched(map(bytes.decode, words), 512):
        encoding = tokenizer.encode(" ".join(word_batch), add_special_tokens=False)
        ids, word_starts = array("i", encoding.ids).tobytes(), sizes_to_offsets(
            [len(word) + 1 for word in word_batch]
        )
        byte_offsets = 4 * np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        yield from (ids[start:stop] for start, stop in pairwise(byte_offsets.tolist()))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], cache: PieceCache, end_id: int
) -> Iterator[_Document]:
    for batch in split_batches(batches, "text", _TOKENIZE_BATCH_BYTES):
        lines = pc.split_pattern(batch["text"], "\n")
        words_by_line = pc.ascii_split_whitespace(lines.flatten())
        data, byte_offsets = flatten_binary(words_by_line.flatten())
        is_piece_start = np.zeros(len(data) + 1, bool)
        is_piece_start[1:-1] = _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        is_piece_start[byte_offsets] = True
        piece_offsets = np.flatnonzero(is_piece_start)
        ids, token_offsets = cache.ids(binary_array(data, piece_offsets))
        word_offsets = token_offsets[np.searchsorted(piece_offsets, byte_offsets)]
        line_offsets = word_offsets[words_by_line.offsets.to_numpy()]
        doc_offsets = line_offsets[lines.offsets.to_numpy()]
        sentence_ends = np.union1d(
            word_offsets[_IS_SENTENCE_END[np.append(np.uint8(0), data)[byte_offsets]]],
            line_offsets,
        )
        interior_ranges = zip(
            np.searchsorted(sentence_ends, doc_offsets[:-1], "right"),
            np.searchsorted(sentence_ends, doc_offsets[1:]),
        )
        rows = zip(
            batch["shard"].to_pylist(),
            batch["doc_id"].to_pylist(),
            doc_offsets[:-1],
            doc_offsets[1:],
            interior_ranges,
        )
        for shard, document_id, start, stop, (first, last) in rows:
            yield _Document(
                shard,
                document_id,
                np.append(ids[start:stop], np.int32(end_id)),
                sentence_ends[first:last] - start,
            )


def _pack_shard(
    documents: Iterable[_Document], sequence_id: int, rules: PackingRules
) -> Iterator[pa.RecordBatch]:
    """Pack a shard in chunks of bounded token count. Each chunk's last sequence is repacked with the next chunk."""
    buffer, token_count = [], 0
    for document in documents:
        if token_count >= _PLANNED_TOKENS:
            pieces = _pieces(buffer, sequence_id, rules, stays_open=True)
            sequence_id = pieces["sequence_id"][-1].as_py()
            num_finalized = int(np.searchsorted(pieces["sequence_id"], sequence_id))
            yield pieces[:num_finalized]
            first, *rest = buffer[num_finalized - len(pieces) :]
            buffer = [
                first.after(pieces["start"][num_finalized].as_py() - first.start),
                *rest,
            ]
            token_count = 0
        buffer.append(document)
        token_count += len(document.ids)
    yield _pieces(buffer, sequence_id, rules)


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, rules: PackingRules
) -> tuple[list[int], list[int]]:
    """Return the sorted positions at which a sequence may end, and their penalties."""
    natural_cuts = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    step = min(rules.unbroken_tokens, rules.sequence_tokens)
    forced_offsets = sizes_to_offsets((np.diff(natural_cuts) - 1) // step)
    sentence_idx = offsets_to_parent_indices(forced_offsets)
    forced_cuts = natural_cuts[sentence_idx] + step * (
        1 + np.arange(len(sentence_idx)) - forced_offsets[sentence_idx]
    )
    cuts_by_type = [doc_offsets, sentence_ends, forced_cuts]
    positions = np.concatenate(cuts_by_type)
    penalties = np.repeat(
        [0, rules.sentence_penalty, rules.truncation_penalty],
        [len(cuts) for cuts in cuts_by_type],
    )
    order = np.argsort(positions)
    return positions[order].tolist(), penalties[order].tolist()


def _pieces(
    documents: list[_Document],
    first_sequence_id: int,
    rules: PackingRules,
    stays_open: bool = False,
) -> pa.RecordBatch:
    doc_offsets = sizes_to_offsets(
        np.array([len(document.ids) for document in documents])
    )
    sentence_ends = np.concatenate(
        [
            start + document.sentence_ends
            for start, document in zip(doc_offsets, documents)
        ]
    )
    cuts = np.array(
        find_min_cost_cuts(
            *_find_candidate_cuts(doc_offsets, sentence_ends, rules),
            rules.sequence_tokens,
            stays_open,
        )
    )
    piece_offsets = np.union1d(cuts, doc_offsets)
    doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
    sequence_idx = np.searchsorted(cuts, piece_offsets[:-1], "right") - 1
    already_packed = np.array([document.start for document in documents])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in documents], pa.int64()
            ).take(doc_idx),
            "start": piece_offsets[:-1]
            - doc_offsets[doc_idx]
            + already_packed[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": (np.diff(doc_offsets) + already_packed)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": piece_offsets[:-1] - cuts[sequence_idx],
            "tokens": binary_array(
                np.concatenate([document.ids for document in documents], dtype="<i4"),
                piece_offsets,
            ),
        }
    )
