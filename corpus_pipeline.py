"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the input tables.
All stages but the last preserve the input columns, whatever their names. Only `doc_id` and `text` are required.
Every stage processes long texts without truncation and returns an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.llm.frames import lean_staging, read_table, resolve_tokenizer_path
from fleetvitals.llm.language_id import filter_by_language_score, train_language_model
from fleetvitals.llm.packing import pack_documents
from fleetvitals.llm.queries import PACKING_TOKENIZER
from fleetvitals.llm.secret_examples import generate_synthetic_findings
from fleetvitals.llm.secret_scan import redact_secrets, train_forest
from fleetvitals.llm.simhash import deduplicate_by_simhash
from fleetvitals.llm.suffix_dedup import FIFTY_WORDS_BYTES, deduplicate_substrings

_log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier and keep documents confidently identified as mostly one labelled language.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. Ties go to the language with
    more training text. A null `lang` only excludes a document from training. With no labels, all documents are kept.
    """
    if "lang" in docs.columns and (model := train_language_model(docs)).languages:
        return filter_by_language_score(docs, model)
    _log.warning(
        "no document has both a language label and a letter, so none is dropped for its language"
    )
    return docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using SimHash on 3-word shingles and a Hamming distance up to 3.

    The smallest id is kept, with nulls last and a hash of the text as the tiebreaker. Duplicate rows collapse to one
    row, as do all null and blank texts.
    """
    return deduplicate_by_simhash(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and drop documents that become empty.

    Fifty words of prose take about 300 bytes, so the threshold catches them even when words are short. Every
    occurrence is removed, so duplicate rows of that length are all dropped. Null and empty texts are kept, and ids
    are ignored.
    """
    return deduplicate_substrings(docs, min_bytes=FIFTY_WORDS_BYTES)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials by replacing them with a placeholder.

    All rows are kept, including duplicates and null or empty texts. A candidate with exactly half of the forest's
    votes is not classified as a secret. A null or missing `source` is treated as an empty path.
    """
    return redact_secrets(docs, train_forest(generate_synthetic_findings(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, in order, into sequences of 2,048 tokens.

    A null or empty text yields only the EOS token. Null ids sort last, a hash of the text breaks ties between equal
    ids, and duplicate rows are each packed. Columns other than `doc_id` and `text` are ignored.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result as Parquet.

    Results are written under `spark.checkpoint.dir`. Only the final one, with a row per packed segment, is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with lean_staging(spark) as materialize:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        materialize.keep_latest()
    return docs
