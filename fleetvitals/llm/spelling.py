"""Group spelling variants: of two words at edit distance 1, the much rarer is treated as a variant of the other.

A single edit changes a word's letter-count vector by a squared distance of at most 2. Words of two adjacent lengths
form a *block*. The Gram matrix of the block's count vectors gives all pairwise squared distances, and the few
candidate pairs within that distance are verified letter by letter.

Each block owns the pairs whose first mismatch falls in its position range, initially the whole word. Such pairs
share the prefix before and the suffix after that range, so an oversized block is split by halving its range and
partitioning each half by prefix and suffix. Every pair is found exactly once, and the cost grows with the
vocabulary size rather than its square.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)

from fleetvitals.functions.text import find_all
from fleetvitals.llm.arrays import sizes_to_offsets, offsets_to_parent_indices
from fleetvitals.llm.frames import doc_id, lean_staging, text_or_empty
from fleetvitals.llm.words import code_points
from fleetvitals.operators.skew import splittable_join
from fleetvitals.sources.staging import Staging

# Regex character class covering the ASCII letters and the Latin-1 letter range.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_OCCURRENCES = 2
FORM_RATIO = 10
BLOCK_WORDS = 4096

_TILE_ROWS = 256
# Bins are sized to hold about as many letters as a full block of words of this length.
_LETTERS_PER_BIN_WORD = 16
# Larger alphabets share columns. Collisions can add false candidates but never drop a true pair.
_COUNT_COLUMNS = 64
_VERIFY_BATCH_LETTERS = 1 << 20
_PADDING = -1
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` letters in `text`, lowercasing A-Z.

    Null or empty texts produce no rows, and long texts are not truncated. Null ids and duplicate rows are passed
    through, other columns are ignored, and empty input produces empty output.
    """
    matches = docs.select(
        doc_id(),
        explode(find_all(text_or_empty(), f"[{letters}]{{{min_length},}}+")).alias(
            "word"
        ),
    )
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    ).otherwise(word)
    return matches.withColumn("word", lowercased)


def count_words(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return each distinct `word` and its count `n`, filtered by `min_length` (code points) and `min_occurrences`."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.where(col("n") >= min_occurrences)


def group_spelling_variants(
    words: DataFrame, ratio: float = FORM_RATIO, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for each word in a vocabulary of `word` and `n`.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point. A word's
    `form` is its most frequent neighbour (ties go to the lexicographically smallest), provided that neighbour is at
    least `ratio` times as frequent; otherwise it is null. `root` is the last word in the chain of forms, or the
    word itself if it has no form.

    Rows with a null word or without a positive `n` are dropped, and counts of duplicate words are summed. Words may
    be of any length and alphabet. Other columns are ignored, and empty input produces empty output. `block_words`
    is the size above which a block is split; it does not affect the result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could run in circles")
    words = (
        words.where(col("word").isNotNull() & (col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with lean_staging(words.sparkSession) as stage:
        words = stage(words)
        symmetric_pairs_expr = (
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        top_neighbour = F.min(struct(-col("other_n"), "other", "other_n")).alias(
            "likeliest"
        )
        neighbours = _find_near_pairs(words, block_words, stage).selectExpr(
            symmetric_pairs_expr
        )
        neighbours = neighbours.groupBy("word").agg(
            count("*").alias("n_near"), top_neighbour
        )
        form = when(col("likeliest.other_n") >= ratio * col("n"), col("likeliest"))
        forms = words.join(neighbours, "word", "left").select(
            "word",
            form["other"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["other_n"].alias("form_n"),
        )
        forms = stage(forms)
        with_roots = forms.join(
            _resolve_roots(forms, stage), "word", "left"
        ).withColumn("root", coalesce("root", "word"))
        result = stage(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )
        stage.keep_latest()
    return result


def _resolve_roots(forms: DataFrame, stage: Staging) -> DataFrame:
    """Resolve the `root` of each word that has a form by pointer jumping, which doubles the hops on each pass."""
    links = forms.dropna(subset="form").select("word", col("form").alias("root"))
    changed = True
    while changed:
        next_hops = links.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = stage(splittable_join(links, next_hops, ["root"], "left"))
        links = joined.select("word", coalesce("further", "root").alias("root"))
        changed = not joined.dropna(subset="further").isEmpty()
    return links


def _find_near_pairs(words: DataFrame, block_words: int, stage: Staging) -> DataFrame:
    """Return each pair at edit distance 1 once. Small blocks of the same length are binned to batch NumPy calls."""
    members = reduce(
        DataFrame.union, _generate_blocks(words, block_words, stage)
    ).withColumn("bin", pmod("block", "bins"))
    # This stage is CPU-heavy despite its small input, so fix the partition count to prevent coalescing.
    partitioned = members.repartition(
        int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "length",
        "bin",
    )
    return partitioned.groupBy("length", "bin").applyInArrow(
        _find_pairs_in_bin, _PAIR_SCHEMA
    )


def _generate_blocks(
    words: DataFrame, block_words: int, stage: Staging
) -> Iterator[DataFrame]:
    """Yield, for each split level, the members of blocks that have at least two words and are not oversized.

    A block is described by its shorter word `length` and the position range [`low`, `high`). A single-position range
    leaves only two letters free to vary, so the alphabet size bounds such a block.
    """
    word, length, low, high = map(col, ("word", "length", "low", "high"))
    lengths = explode(array(F.length(word) - 1, F.length(word))).alias("length")
    members = (
        words.select("word", "n", lengths)
        .where(length >= 0)
        .withColumns({"low": lit(0), "high": length + 1})
    )
    block_key = xxhash64(
        length, low, high, F.left(word, low), F.right(word, length - high)
    )
    is_oversized = (col("count") > block_words) & (high - low > 1)
    split_range_expr = (
        "stack(2, low, (low + high) >> 1, (low + high) >> 1, high) AS (low, high)"
    )
    # Safe to broadcast: words totalling n letters have fewer than sqrt(2n) distinct lengths.
    num_bins = (
        floor(col("count") * (length + 1) / (_LETTERS_PER_BIN_WORD * block_words)) + 1
    )
    length_stats = broadcast(
        members.groupBy("length").count().withColumn("bins", num_bins)
    )
    with_counts = members.join(length_stats, "length").withColumn("block", block_key)
    while True:
        yield with_counts.where(~is_oversized).select(
            "word", "n", "length", "bins", "low", "high", "block"
        )
        if with_counts.where(is_oversized).isEmpty():
            return
        members = (
            with_counts.where(is_oversized)
            .selectExpr("word", "n", "length", "bins", split_range_expr)
            .withColumn("block", block_key)
        )
        with_counts = stage(
            splittable_join(
                members, members.groupBy("block").count().where("count > 1"), ["block"]
            )
        )


def _find_pairs_in_bin(members: pa.Table) -> pa.Table:
    members = members.sort_by(
        [(name, "ascending") for name in ("block", "low", "high")]
    )
    block_keys, low, high = (
        members[name].to_numpy() for name in ("block", "low", "high")
    )
    is_block_start = (
        (np.diff(block_keys) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
    )
    letters = _build_letter_matrix(
        members["word"].combine_chunks(), members["length"][0].as_py() + 1
    )
    pairs = [np.zeros((2, 0), np.int64)]
    for candidates in find_candidate_pairs(
        count_letters(letters), sizes_to_offsets(is_block_start)
    ):
        for left, right in np.array_split(
            candidates,
            candidates.size * letters.shape[1] // _VERIFY_BATCH_LETTERS + 1,
            1,
        ):
            mismatch_pos, is_single_edit = check_single_edit(
                letters[left], letters[right]
            )
            is_block_match = (
                is_single_edit
                & (low[left] <= mismatch_pos)
                & (mismatch_pos < high[left])
            )
            pairs.append(np.stack([left[is_block_match], right[is_block_match]]))
    left, right = (
        members.select(["word", "n"]).take(indices) for indices in np.hstack(pairs)
    )
    return pa.table([*left.columns, *right.columns], ["word", "n", "other", "other_n"])


def _build_letter_matrix(words: pa.Array, width: int) -> np.ndarray:
    """Encode each word as a right-padded row of zero-based letter ids."""
    codepoints, offsets = code_points(words)
    row_indices = offsets_to_parent_indices(offsets)
    letters = np.full((len(words), width), _PADDING, np.int32)
    letters[row_indices, np.arange(len(codepoints)) - offsets[row_indices]] = np.unique(
        codepoints, return_inverse=True
    )[1]
    return letters


def count_letters(letters: np.ndarray) -> np.ndarray:
    """Return a matrix of letter counts with one row per word."""
    num_columns = min(letters.max() + 1, _COUNT_COLUMNS)
    flat_indices = (
        np.arange(len(letters))[:, None] * num_columns + letters % num_columns
    )
    return (
        np.bincount(
            flat_indices[letters != _PADDING], minlength=len(letters) * num_columns
        )
        .reshape(-1, num_columns)
        .astype(float)
    )


def find_candidate_pairs(
    counts: np.ndarray, block_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per tile, the same-block row pairs at a squared distance of at most 2. `block_ids` must be ascending."""
    squared_norms = (counts * counts).sum(axis=1)
    for start in range(0, len(counts), _TILE_ROWS):
        rows = slice(start, start + _TILE_ROWS)
        columns = slice(start, np.searchsorted(block_ids, block_ids[rows][-1], "right"))
        gram = counts[rows] @ counts[columns].T
        gram -= squared_norms[columns] / 2
        left, right = np.add(
            np.divmod(
                np.flatnonzero(gram >= squared_norms[rows, None] / 2 - 1), gram.shape[1]
            ),
            start,
        )
        is_candidate = (left < right) & (block_ids[left] == block_ids[right])
        yield np.stack([left[is_candidate], right[is_candidate]])


def check_single_edit(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of distinct words, return the first mismatch position and whether they are one edit apart.

    Pairs of two unpadded words are rejected here; they are handled by the block where theirs is the shorter length.
    """
    mismatches = left != right
    mismatch_pos = mismatches.argmax(axis=1)
    in_prefix = np.arange(left.shape[1] - 1) < mismatch_pos[:, None]

    def is_insertion(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        return (shorter[:, -1] == _PADDING) & (
            in_prefix | (shorter[:, :-1] == longer[:, 1:])
        ).all(axis=1)

    is_substitution = (left[:, -1] == _PADDING) & (mismatches.sum(axis=1) == 1)
    return mismatch_pos, is_substitution | is_insertion(left, right) | is_insertion(
        right, left
    )
