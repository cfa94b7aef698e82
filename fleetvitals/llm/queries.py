"""Predefined corpus queries. Each takes a Spark session and the input data directory, and returns a DataFrame.

When an operator returns texts or token ids, the query reports their sizes and hashes instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    sha2,
    size,
    when,
)

from fleetvitals.llm.byte_bpe import encode_texts
from fleetvitals.llm.embedding_dedup import cluster_embeddings
from fleetvitals.llm.frames import read_table, text_bytes, resolve_tokenizer_path
from fleetvitals.llm.language_id import identify_languages, train_language_model
from fleetvitals.llm.mtree_search import build_trees, quantize, top_k
from fleetvitals.llm.packing import pack_documents
from fleetvitals.llm.secret_examples import generate_synthetic_findings
from fleetvitals.llm.secret_scan import scan_secrets, train_forest
from fleetvitals.llm.sharding import assign_shards
from fleetvitals.llm.simhash import cluster_by_simhash
from fleetvitals.llm.suffix_dedup import FIFTY_WORDS_BYTES, remove_repeats
from fleetvitals.llm.token_alignment import align_tokens, count_links
from fleetvitals.llm.token_groups import TokenizerPair
from fleetvitals.llm.toxicity import classify, train_chain

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Brute-force equivalent of `nearest_embeddings` in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.steps) = len(c.steps) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its cluster, and whether deduplication keeps it."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, using a classifier chain that predicts the `junk` label first."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (col("quality") == 0).alias("junk"), "toxic"
    )
    predictions = classify(docs, train_chain(docs, labels, ["junk", "toxic"]))
    return predictions.select(
        "doc_id", "is_toxic", "toxic_probability", "junk_probability"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, using a random forest trained on synthetic findings."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"),
        train_forest(generate_synthetic_findings(spark)),
    )
    return scanned.select(
        "doc_id",
        size("secrets").alias("n_secrets"),
        "n_candidates",
        "secrets",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100, k: int = 10
) -> DataFrame:
    """Return the top `k` other embeddings by dot product for each id divisible by `query_stride`.

    Embeddings are quantized in steps of 1/1024.
    """
    vector = quantize(col("embedding"), 1024)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return top_k(
        build_trees(vectors), vectors.where(col("vec_id") % query_stride == 0), k
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, excluding the 25% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in repeated passages of at least 400 bytes, and a hash of the remaining text.

    Many fifty-word passages are below that threshold and are retained. `has_repeated_passage` and `n_repeated_bytes`
    cover all repeated passages of at least 200 bytes, which are the ones the pipeline removes.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), report_bytes=FIFTY_WORDS_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("reported_spans") > 0).alias("has_repeated_passage"),
        expr(
            "aggregate(reported_spans, 0L, (total, span) -> total + span.end - span.start) AS n_repeated_bytes"
        ),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report how frequent its alignment links are in the corpus."""
    tokenizers = TokenizerPair(
        *(resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    )
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizers)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = count_links(
        aligned.withColumn("groups_sha256", digest).drop("groups"), tokenizers
    ).documents
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts together.

    Shard boundaries are recomputed whenever the shard count changes, so `grown_shard` is always null.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), num_shards
    ).select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
