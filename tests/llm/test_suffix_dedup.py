import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm.queries import repeated_passages
from fleetvitals.llm.suffix_dedup import remove_repeats, deduplicate_substrings
from fleetvitals.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter


def brute_force_dedup(
    texts: list[str | None], length: int
) -> list[tuple[tuple, bytes]]:
    """Return each text's removed spans and remaining bytes, computed by counting every sliding window."""
    corpus = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in corpus
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for data, doc_hashes in zip(corpus, window_hashes):
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(
    documents, rows: list[tuple], length: int, **options: int
) -> None:
    actual = remove_repeats(documents(rows), length, **options).collect()
    expected = brute_force_dedup([text for _, text in rows], length)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


def random_text(seed: int, size: int, alphabet: str = "abcdefghijklmnop ") -> str:
    return "".join(random.Random(seed).choices(alphabet, k=size))


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("\0ab", max_size=5), st.integers(1, 90)), max_size=5),
    st.integers(5, 200),
)
def test_concatenated_buckets_equal_suffix_array(repetitions, bucket_size):
    data = "".join(pattern * count for pattern, count in repetitions).encode()
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).sorted_buckets(
        np.arange(len(data)), bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_handles_edge_case_rows_and_min_length_boundary(documents):
    long_enough = random_text(1, 400)
    too_short = random_text(2, 399)
    split_text = random_text(3, 500)
    rows = [
        (1, f"A{long_enough}B"),
        (2, f"C{long_enough}D"),
        (3, f"E{too_short}F"),
        (4, f"G{too_short}H"),
        (4, too_short),
    ]
    rows += [
        (5, random_text(4, 300) + split_text[:250]),
        (6, split_text[250:] + random_text(5, 300)),
        (7, split_text),
    ]
    rows += [
        (8, "z" * 400),
        (9, "y" * 401),
        (10, "was " * 60_000),
        (11, random_text(6, 450) + "-" + random_text(6, 450)),
    ]
    rows += [
        (12, None),
        (13, ""),
        (None, random_text(7, 420, "éü€😀")),
        (14, random_text(8, 400)),
        (14, random_text(8, 400)),
    ]
    rows += [(15, random_text(9, 150_000) + long_enough + random_text(10, 150_000))]
    assert_matches_brute_force(documents, rows, 400)


def test_splitting_skewed_anchors_does_not_change_result(documents):
    passage = random_text(0, 700)
    rows = [
        (
            n,
            random_text(n, 200, "ab")
            + passage[n % 7 :]
            + random_text(-n - 999, 200, "ab"),
        )
        for n in range(1, 120)
    ]
    assert_matches_brute_force(documents, rows, 400, block_bytes=1500)


@pytest.mark.parametrize("length", [8, 13])
def test_short_windows_over_binary_alphabet(documents, length):
    rows = [(n, random_text(n, n % 40, "ab")) for n in range(12 * length)]
    assert_matches_brute_force(documents, rows, length)


def test_reporting_shorter_repeats_does_not_change_removed_spans(documents):
    rows = [(n % 150, random_text(n % 150, n % 50, "ab")) for n in range(160)] + [
        (None, None)
    ]
    assert_matches_brute_force(documents, rows, 16, report_bytes=12)


def test_deduplication_preserves_schema_and_utf8_boundaries(table):
    passage = random_text(1, 400)
    rows = [
        (1, f"aé{passage}€b", 1),
        (2, f"cũ{passage}₭d", 1),
        (3, passage, 1),
        (4, None, None),
        (5, "", 0),
    ]
    docs_df = table("doc_id long, text string, n_chars long", rows)
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {
        (row.doc_id, row.text, row.n_chars, row.spans)
        for row in deduplicated_df.collect()
    } == {
        (1, "ab", 2, "spans"),
        (2, "cd", 2, "spans"),
        (4, None, None, "spans"),
        (5, "", 0, "spans"),
    }


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    docs, expected = sample_rows("documents"), set()
    removed, reported = (
        brute_force_dedup([doc["text"] for doc in docs], length)
        for length in (400, 200)
    )
    for doc, (spans, remaining), (reported_spans, unreported) in zip(
        docs, removed, reported
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.add(
            (
                doc["doc_id"],
                size,
                size - len(remaining),
                len(spans),
                digest,
                bool(reported_spans),
                size - len(unreported),
            )
        )
    assert (
        set(map(tuple, repeated_passages(spark, str(sample_dir)).collect())) == expected
    )
