import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetvitals.llm import packing
from fleetvitals.llm.frames import resolve_tokenizer_path
from fleetvitals.llm.packing import PackingRules, find_min_cost_cuts, pack_documents
from fleetvitals.llm.queries import PACKING_TOKENIZER, packed_pieces

TOKENIZER_PATH = resolve_tokenizer_path(PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
WORD_CACHE = packing._build_word_cache(TOKENIZER_PATH)


def encode_with_eos(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def sort_and_check_pieces(pieces_df, max_tokens: int) -> list:
    """Return the pieces in sequence order, asserting that each sequence is contiguous and fits in ``max_tokens``."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_rows in groupby(rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*[(row.offset, row.length) for row in sequence_rows])
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert min(lengths) > 0 and sum(lengths) <= max_tokens
    return rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9),
    st.integers(6, 12),
)
def test_min_cost_cuts_match_brute_force(segments, max_tokens):
    positions = list(accumulate((length for length, _ in segments), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(cuts) -> float:
        return sum(
            max_tokens - (b - a) + penalties[b] if b - a <= max_tokens else np.inf
            for a, b in pairwise(cuts)
        )

    cut_subsets = [
        subset
        for count in range(len(positions))
        for subset in combinations(positions[1:-1], count)
    ]
    min_cost = min(compute_cost([0, *subset, positions[-1]]) for subset in cut_subsets)
    assert (
        compute_cost(
            find_min_cost_cuts(positions, list(penalties.values()), max_tokens)
        )
        == min_cost
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"aeSΣİß1.,!'<= \n\t\xa0\x1ć̸가中😀", "<|endoftext|>"])
    ).map("".join)
)
def test_word_cache_matches_full_text_tokenization(text):
    batch = pa.record_batch(
        {"shard": [0, 0], "doc_id": [1, 2], "text": [text, text[::-1]]}
    )
    assert [
        doc.ids.tolist() for doc in packing._tokenize_batches([batch], WORD_CACHE, 1)
    ] == [encode_with_eos(text), encode_with_eos(text[::-1])]


def test_sequences_prefer_document_then_sentence_boundaries(documents):
    sentence = "one two three four five six."
    docs = documents(
        [(1, sentence), (2, " ".join([sentence] * 2)), (3, " ".join([sentence] * 4))]
    )
    pieces = sort_and_check_pieces(
        pack_documents(docs, TOKENIZER_PATH, PackingRules(sequence_tokens=18)), 18
    )
    assert [(row.doc_id, row.start, row.length, row.offset) for row in pieces] == [
        (1, 0, 8, 0),
        (2, 0, 15, 0),
        (3, 0, 14, 0),
        (3, 14, 15, 0),
    ]


def test_edge_case_rows_pack_losslessly_in_order_regardless_of_partitioning(documents):
    rows = [
        (-5, None),
        (1, ""),
        (2, "no end " * 30_000),
        (3, "Twice."),
        (3, "Twice."),
        (4, "\n\n. !"),
    ]
    rows += [(10**12 + n, f"Line {n}.\nAnd more") for n in range(60)] + [
        (None, "no id")
    ]
    pieces = sort_and_check_pieces(
        pack_documents(documents(rows), TOKENIZER_PATH, shard_bytes=128), 2048
    )
    packed_tokens = np.frombuffer(b"".join(row.tokens for row in pieces), "<u4")
    assert packed_tokens.tolist() == [
        token for _, text in rows for token in encode_with_eos(text)
    ]
    assert [row.doc_id for row in pieces if row.start == 0] == [
        doc_id for doc_id, _ in rows
    ]
    assert pieces == sort_and_check_pieces(
        pack_documents(
            documents(rows[::-1]).coalesce(1), TOKENIZER_PATH, shard_bytes=128
        ),
        2048,
    )


def test_short_documents_pack_with_little_padding(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'one two three four five six seven eight nine' AS text"
    )
    pieces_df = pack_documents(docs, TOKENIZER_PATH)
    num_tokens, num_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens == 2_000_000 and num_tokens > 0.99 * 2048 * num_sequences


def test_partial_sequence_carries_over_between_planning_windows(monkeypatch):
    texts = [" ".join(["A short one."] * (1 + 37 * n % 50)) for n in range(300)]
    batch = pa.record_batch({"shard": [0] * 300, "doc_id": range(300), "text": texts})

    def pack_batch() -> list[dict]:
        pieces = packing._pack_shard(
            packing._tokenize_batches([batch], WORD_CACHE, 1),
            0,
            PackingRules(sequence_tokens=128),
        )
        return pa.Table.from_batches(pieces).to_pylist()

    single_window_pieces = pack_batch()
    token_counts = Counter()
    monkeypatch.setattr(packing, "_PLANNED_TOKENS", 300)
    multi_window_pieces = pack_batch()
    for piece in multi_window_pieces:
        ids = encode_with_eos(texts[piece["doc_id"]])
        start = token_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
        assert (
            np.frombuffer(piece["tokens"], "<u4").tolist()
            == ids[start : start + piece["length"]]
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        n: len(encode_with_eos(text)) for n, text in enumerate(texts)
    }
    assert (
        multi_window_pieces[-1]["sequence_id"]
        <= 1.02 * single_window_pieces[-1]["sequence_id"]
    )


def test_rejects_whitespace_preserving_tokenizer(documents):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(documents([]), resolve_tokenizer_path("byte_bpe_50k.json"))


def test_handles_empty_input(documents):
    assert pack_documents(documents([]), TOKENIZER_PATH).count() == 0


def test_query_packs_sample_losslessly_with_little_padding(
    spark, sample_dir, sample_rows
):
    ids = {
        doc["doc_id"]: np.array(encode_with_eos(doc["text"]), "<u4")
        for doc in sample_rows("documents")
    }
    pieces = sort_and_check_pieces(packed_pieces(spark, str(sample_dir)), 2048)
    token_counts = Counter()
    for row in pieces:
        assert (row.start, row.doc_tokens) == (
            token_counts[row.doc_id],
            len(ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert token_counts.total() > 0.985 * 2048 * len(
        {row.sequence_id for row in pieces}
    )
