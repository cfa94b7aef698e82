"""Near-duplicate detection with SimHash fingerprints, using Golay-code fuzzy hashing to generate candidates.

For a Hamming distance of d, a fingerprint is split into d + 1 segments, treated as circular. With at most d
differing bits, some segment matches exactly and the next two contain at most two differing bits in total. A
bucket key combines a segment's exact bits with a Golay codeword near the following 23 bits, so fingerprints
within the distance always share a key. Candidates that share a key are then verified by exact Hamming distance.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    getbit,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fleetvitals.llm.arrays import (
    UnionFind,
    flatten_lists,
    offsets_to_parent_indices,
    stretches,
    find_whitespace_splits,
)
from fleetvitals.llm.frames import (
    doc_id,
    document_key,
    with_arrow_batch_limit,
    lean_staging,
    text_bytes,
    make_text_udf,
)
from fleetvitals.llm.golay import WORD_BITS, find_nearby_codewords
from fleetvitals.operators.graphs import connected_components
from fleetvitals.operators.skew import splittable_join
from fleetvitals.sources.staging import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 2048
HASH_SEED = 42


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Text is split
    on ASCII whitespace with A-Z lowercased; a text with fewer than `shingle_words` words forms a single shingle.

    Returns one row per input row: `doc_id`, `fingerprint` and `component_id`, the smallest id in the cluster.
    Null and blank texts have fingerprint zero and are clustered like any other. Duplicate rows are preserved, and a
    cluster with only null ids has a null `component_id`. Very long text is hashed in full, in chunks. Other
    columns are ignored, and empty input returns no rows.
    """
    members = _assign_groups(docs, doc_id(), shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return splittable_join(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, the one with the smallest id, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    # Cast the key to the type it has after staging, so the join below avoids a second shuffle of the documents.
    key = document_key().cast("struct<id: bigint, check: bigint>").alias("key")
    canonical_keys = (
        _assign_groups(docs, key, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min("key").alias("key"))
    )
    keyed_docs = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    return keyed_docs.join(canonical_keys, "key", "left_semi").select("row.*")


def _assign_groups(
    docs: DataFrame, id_column: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `id_column`, `fingerprint` and `group`, the smallest fingerprint in its cluster."""
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprints = materialize(
        with_arrow_batch_limit(docs).select(
            id_column, fingerprint_udf(text_bytes()).alias("fingerprint")
        )
    )
    clustered = splittable_join(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    )
    return clustered.withColumn("group", coalesce("group", "fingerprint"))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return each distinct `fingerprint` connected to a smaller one, with the smallest in its component as `group`.

    Buckets with more than `bucket_size` fingerprints are split without losing any match: their varying bits are
    assigned round-robin to `max_distance` + 1 bands, so two fingerprints within the distance agree on at least one band.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    # Key generation expands the row count about 20x, so its small input partitions must not be coalesced.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )
    keyed = distinct_fingerprints.mapInArrow(
        partial(_generate_golay_keys, max_distance), "bucket long, fingerprint long"
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    needs_split = (col("size") > bucket_size) & (bit_count("varying") > max_distance)
    bucket_dfs = []
    with lean_staging(fingerprints.sparkSession) as stage:
        while True:
            bucket_stats = keyed.groupBy("bucket").agg(
                count("*").alias("size"), varying_bits.alias("varying")
            )
            keyed = stage(
                splittable_join(keyed, bucket_stats.where("varying != 0"), ["bucket"])
            )
            bucket_dfs.append(
                keyed.where(~needs_split)
                .groupBy("bucket")
                .agg(collect_set("fingerprint").alias("members"))
            )
            keyed = keyed.where(needs_split)
            if not keyed.count():
                break
            keyed = keyed.select(
                explode(_split_bucket_keys(max_distance + 1)).alias("bucket"),
                "fingerprint",
            ).distinct()
        bucket_members = reduce(DataFrame.union, bucket_dfs).select("members")
        edges = bucket_members.mapInArrow(
            partial(_verify_bucket_links, max_distance), "node long, parent long"
        )
        return connected_components(edges).toDF("fingerprint", "group")


def _split_bucket_keys(num_bands: int) -> Column:
    """Return one bucket key per band of the `varying` bits: a hash of the fingerprint with the other bands masked out."""
    varying_positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit("varying", position) == 1
    )

    def build_key(band: Column) -> Column:
        masked_positions = F.filter(
            varying_positions, lambda _, i: i % num_bands != band
        )
        bits = transform(
            masked_positions,
            lambda position: call_function("shiftleft", lit(1).cast("long"), position),
        )
        return aggregate(
            bits,
            lit(0).cast("long"),
            lambda mask, bit: mask.bitwiseOR(bit),
            lambda mask: xxhash64(mask, mask.bitwiseOR(col("fingerprint"))),
        )

    return transform(sequence(lit(0), lit(num_bands - 1)), build_key)


def _shingles_by_section(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    words, word_count = [], 0
    for start, stop in pairwise(
        [0, *find_whitespace_splits(np.frombuffer(text, np.uint8)), len(text)]
    ):
        new_words = text[start:stop].lower().split()
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield [b" ".join(words)]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, texts.to_pylist()):
        for shingles in _shingles_by_section(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            text_votes += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
                0, np.int32
            ) - len(hashes)
    return pa.array(np.packbits(bit_votes > 0).view(np.int64))


def _generate_golay_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_segments = max(max_distance + 1, 2)
    fuzzy_mask = (1 << min(WORD_BITS, 2 * (64 // num_segments))) - 1
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for segment in range(num_segments):
            start = 64 * segment // num_segments
            end = 64 * (segment + 1) // num_segments
            rotated = (
                fingerprints.view(np.uint64) >> start
                | fingerprints.view(np.uint64) << (-start % 64)
            ).view(np.int64)
            row_indices, codewords = find_nearby_codewords(
                rotated >> (end - start) & fuzzy_mask
            )
            exact_bits = rotated[row_indices] & (1 << (end - start)) - 1
            yield pa.record_batch(
                {
                    "bucket": segment << 44 | codewords << 32 | exact_bits,
                    "fingerprint": fingerprints[row_indices],
                }
            )


def _verify_bucket_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and emit just enough edges to connect those within `max_distance`."""
    for batch in batches:
        for chunk in stretches(batch["members"].value_lengths().to_numpy(), 1 << 18):
            fingerprints, offsets = flatten_lists(batch["members"][chunk])
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            union_find = UnionFind(len(nodes))
            bucket_end = offsets[1:][offsets_to_parent_indices(offsets)]
            indices = np.arange(len(fingerprints))
            for gap in range(1, np.diff(offsets).max()):
                indices = indices[indices + gap < bucket_end[indices]]
                distances = np.bitwise_count(
                    (fingerprints[indices] ^ fingerprints[indices + gap]).view(
                        np.uint64
                    )
                )
                match_indices = indices[distances <= max_distance]
                union_find.unite(
                    node_indices[match_indices], node_indices[match_indices + gap]
                )
            parents = nodes[union_find.root]
            yield pa.record_batch({"node": nodes, "parent": parents}).filter(
                nodes != parents
            )
