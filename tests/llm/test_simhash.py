import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64

from fleetvitals.llm import simhash
from fleetvitals.llm.frames import read_table
from fleetvitals.llm.golay import find_nearby_codewords
from fleetvitals.llm.queries import simhash_duplicates
from tests.comparison import final_plan
from tests.llm.components import min_reachable_labels


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_each_word_has_one_or_six_nearby_codewords():
    word_indices, codewords = find_nearby_codewords(np.arange(2048) + (77 << 11))
    assert Counter(Counter(word_indices.tolist()).values()) == {1: 277, 6: 1771}
    assert codewords.max() < 4096


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_within_distance_share_bucket_key(distance):
    rng = random.Random(distance)
    bucket_keys = defaultdict(set)
    error_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    pairs = [(base := rng.getrandbits(64), base ^ mask) for mask in error_masks]
    fingerprints = np.unique(np.array(pairs, np.uint64)).view(np.int64)
    for batch in simhash._generate_golay_keys(
        distance, [pa.record_batch({"fingerprint": fingerprints})]
    ):
        for bucket, value in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            bucket_keys[value % 2**64].add(bucket)
    assert all(bucket_keys[left] & bucket_keys[right] for left, right in pairs)


@pytest.mark.parametrize("distance, bucket_size", [(3, 40), (5, 2048)])
def test_skewed_buckets_preserve_connected_components(table, distance, bucket_size):
    rng = random.Random(1)
    centroids = [rng.getrandbits(64) for _ in range(3)]
    error_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(900)
    ]
    fingerprints = sorted(
        {(rng.choice(centroids) ^ mask) - 2**63 for mask in error_masks}
    )
    clusters_df = simhash.cluster_fingerprints(
        table("fingerprint long", [(value,) for value in fingerprints]),
        distance,
        bucket_size,
    )
    expected = zip(
        fingerprints,
        min_reachable_labels(
            within_hamming_distance(fingerprints, distance), fingerprints
        ),
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (value, component_id)
        for value, component_id in expected
        if value != component_id
    ]


LONG_TEXT = " ".join(f"w{n}" for n in range(60_000))
EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (4, " \t\v"),
    (6, "Two WORDS"),
    (7, "two\nwords"),
    (8, "É a\xa0b"),
    (9, "é a\xa0b"),
]
EDGE_CASE_ROWS += [
    (11, LONG_TEXT),
    (10, LONG_TEXT + " more"),
    (12, "twice"),
    (12, "twice"),
    (None, "twice"),
    (None, "no id"),
]


def test_handles_edge_case_rows(documents):
    rows = simhash.cluster_by_simhash(documents(EDGE_CASE_ROWS)).collect()
    expected_components = [3, 3, 3, 6, 6, 8, 9, 10, 10, 12, 12, 12, None]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(
        (doc_id, fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(EDGE_CASE_ROWS, expected_components)
    )


def test_deduplication_keeps_one_row_per_cluster(documents):
    docs = documents(EDGE_CASE_ROWS)
    deduplicated_df = simhash.deduplicate_by_simhash(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 6, 8, 9, 10, 12, None]
    )


def test_deduplication_shuffles_documents_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = final_plan(
        simhash.deduplicate_by_simhash(
            read_table(session, str(sample_dir), "documents")
        )
    )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_handles_empty_input(documents):
    assert simhash.cluster_by_simhash(documents([])).count() == 0


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    doc_ids, fingerprints = zip(
        *[(doc["doc_id"], fingerprint(doc["text"])) for doc in sample_rows("documents")]
    )
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        min_reachable_labels(within_hamming_distance(fingerprints, 3), doc_ids),
    )
    assert sorted(
        map(tuple, simhash_duplicates(spark, str(sample_dir)).collect())
    ) == sorted(expected)
