import hashlib
import random
import tracemalloc
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm.byte_bpe import (
    ByteBpe,
    decode_ids,
    encode_texts,
    merge_in_windows,
    read_ranks,
)
from fleetvitals.llm.frames import resolve_tokenizer_path
from fleetvitals.llm.pretokenize import PreTokenizer
from fleetvitals.llm.queries import BYTE_RANKS, token_round_trip

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("''  strevmldS1!\n\t\xa0\x1c\x85é½中😀́", max_size=14),
    min_size=1,
    max_size=6,
)
SPLITTER = PreTokenizer()


@cache
def codecs() -> tuple[ByteBpe, tiktoken.Encoding]:
    ranks = read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    return ByteBpe(ranks), tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=600)
@given(TRICKY_TEXTS)
def test_pretokenizer_boundaries_match_regex(texts):
    sizes = [
        len(piece.encode()) for text in texts for piece in regex.findall(PATTERN, text)
    ]
    assert SPLITTER.piece_bounds(pa.array(texts)).tolist() == list(
        accumulate(sizes, initial=0)
    )


@settings(deadline=None, database=None)
@given(TRICKY_TEXTS | st.lists(st.text(), min_size=1, max_size=4))
def test_ids_and_offsets_match_tiktoken_and_round_trip(texts):
    tokenizer, reference = codecs()
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    token_sizes = [
        map(len, reference.decode_tokens_bytes(row)) for row in ids.to_pylist()
    ]
    assert offsets.to_pylist() == [
        list(accumulate(sizes, initial=0))[:-1] for sizes in token_sizes
    ]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("window", [1, 5, 64])
@pytest.mark.parametrize(
    "letters", ["a", "ab", "ACGT", "etaoinsh", "-=", "01", "ÃÂ", "中文的"]
)
def test_windowed_merge_matches_encoding_whole_piece(letters, window):
    _, reference = codecs()
    tokens = reference.decode_tokens_bytes(range(reference.n_vocab))
    rng = random.Random(window)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    piece = "".join(
        rng.choice(letters) * rng.choice([1, 1, 1, 2, 70]) for _ in range(300)
    )
    assert merge_in_windows(
        ranks, tokens, piece.encode(), window
    ).tolist() == reference.encode_ordinary(piece)


def test_large_text_without_whitespace_uses_bounded_memory():
    tokenizer, reference = codecs()
    texts = pa.array(["ACGT" * 1_000_000])
    tracemalloc.start()
    ids, _ = tokenizer.encode(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 25 * 4_000_000
    assert (
        ids.flatten().to_numpy().tolist()
        == reference.encode_ordinary("ACGT" * 1000) * 1000
    )


def test_code_point_classes_match_tiktoken():
    tokenizer, reference = codecs()
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x20000), 0xE0001, 0x10FFFF]
    )
    assert tokenizer.encode(pa.array([text]))[
        0
    ].flatten().to_numpy().tolist() == reference.encode_ordinary(text)


def test_edge_case_rows_round_trip(documents):
    rows = [(1, None), (2, ""), (None, "<|endoftext|>"), (3, "it's"), (3, "it's")]
    rows += [(4, "ab" * 20_000), (5, "é x" * 10**6)]
    encoded = encode_texts(documents(rows), resolve_tokenizer_path(BYTE_RANKS))
    assert Counter(
        (row.doc_id, tuple(row.ids)) for row in encoded.drop("offsets").collect()
    ) == Counter(
        (doc_id, tuple(codecs()[1].encode_ordinary(text or "")))
        for doc_id, text in rows
    )
    decoded = decode_ids(encoded, resolve_tokenizer_path(BYTE_RANKS)).collect()
    assert Counter(
        (doc_id, bytes(data).decode()) for doc_id, data in decoded
    ) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_unknown_ids_decode_to_null(table):
    df = table(
        "doc_id long, ids array<int>",
        [(1, None), (2, [None]), (3, [-1]), (4, [50256]), (5, []), (6, [0])],
    )
    decoded = dict(decode_ids(df, resolve_tokenizer_path(BYTE_RANKS)).collect())
    assert decoded == {1: None, 2: None, 3: None, 4: None, 5: b"", 6: b"!"}


def test_empty_input_returns_no_rows(documents):
    assert encode_texts(documents([]), resolve_tokenizer_path(BYTE_RANKS)).count() == 0


def test_round_trip_query_matches_tiktoken_on_sample_data(
    spark, sample_dir, sample_rows
):
    expected = set()
    for doc in sample_rows("documents"):
        ids = codecs()[1].encode_ordinary(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        ]
        expected.add((doc["doc_id"], len(ids), *digests))
    assert (
        set(map(tuple, token_round_trip(spark, str(sample_dir)).collect())) == expected
    )
