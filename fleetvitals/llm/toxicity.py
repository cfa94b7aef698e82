"""Toxicity classification with a classifier chain (Read et al., "Classifier chains for multi-label classification").

Each category has a logistic regression over a text's word prefixes and style features, and over the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so a later model relies on
an earlier one only to the extent that it generalises to unseen texts.

Word features are normalised by text length, which would dilute a few toxic lines in a long text. Overlapping
passages are therefore scored as well, and the maximum probability is used.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, size, xxhash64

from fleetvitals.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_binary,
    flatten_lists,
    in_sections,
    list_array,
    offsets_to_parent_indices,
    struct_array,
    slice_texts_by_bytes,
)
from fleetvitals.llm.frames import (
    bounded_sample,
    doc_id,
    with_arrow_batch_limit,
    lean_staging,
    make_text_udf,
    text_or_empty,
)
from fleetvitals.llm.words import Alphabet, Words, unicode_alphabet

MAX_TRAINING_ROWS = 12_000
# The training set is also capped by its total number of non-zero features, which take eight bytes each.
MAX_TRAINING_FEATURES = 16_000_000
FOLDS = 4
# Below 0.5 because keeping a toxic text (false negative) costs more than dropping a clean one (false positive).
THRESHOLD = 0.3
PASSAGE_BYTES = 768

# Each passage is another chance of a false positive, so passage odds are divided by this factor.
_PASSAGE_PENALTY = 3
_FEATURE_BITS = 21
# Each word contributes its prefixes of these lengths, so that the model learns stems.
_PREFIX_LENGTHS = range(3, 11)
# A feature's value saturates at a frequency of one occurrence per this many words.
_SATURATION_WORDS = 50
_STYLE_BINS = 16
_STYLE_FEATURES = 4 * _STYLE_BINS
_MAX_SELECTED_FEATURES = 2000
_RIDGE_PENALTY = 1.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with `height` rows."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.height, self.rows[mask], self.columns[mask], self.values[mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * weights[self.rows], n_columns)


class CategoryModel(NamedTuple):
    """Logistic regression for one category. Weight order: `features`, preceding categories, intercept."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(
        self, matrix: SparseRows, previous_probs: list[np.ndarray]
    ) -> np.ndarray:
        return _sigmoid(
            _build_design_matrix(matrix, self.features, previous_probs).times(
                self.weights
            )
        )


ClassifierChain = dict[str, CategoryModel]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    n_folds: int = FOLDS,
    max_features: int = MAX_TRAINING_FEATURES,
) -> ClassifierChain:
    """Train a chain over `categories`, in order, on at most `max_rows` labelled documents sampled by ID hash.

    `labels` has `doc_id` and one 0/1 or boolean column per category. A null label excludes the document from
    that category only. Duplicate IDs resolve to the maximum label and the maximum text, and null IDs are ignored.
    Identical texts share a fold. A category with no positive examples is never predicted. If the sample has more
    than `max_features` non-zero features in total, the documents with the most features are dropped.
    """
    aggs = [
        F.max((col(name).cast("int") > 0).cast("int")).alias(f"label_{i}")
        for i, name in enumerate(categories)
    ]
    labelled = (
        labels.groupBy("doc_id")
        .agg(*aggs)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(labelled, col("doc_id"), max_rows, labelled.count())
    texts = (
        with_arrow_batch_limit(docs)
        .select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
    )
    texts = texts.groupBy(*sampled_labels.columns).agg(F.max("text").alias("text"))
    features_udf = make_text_udf(
        partial(_feature_lists, unicode_alphabet()),
        "columns array<int>, values array<float>",
    )
    fold = pmod(xxhash64("text"), lit(n_folds)).alias("fold")
    sample = texts.select(
        *sampled_labels.columns, fold, features_udf(col("text")).alias("words")
    )
    running_total = F.sum("size").over(Window.orderBy("size", "doc_id"))
    with lean_staging(docs.sparkSession) as stage:
        sample = stage(sample.withColumn("size", size("words.columns")))
        in_budget = sample.select("doc_id", running_total.alias("features")).where(
            col("features") <= max_features
        )
        sample = (
            sample.join(broadcast(in_budget), "doc_id", "left_semi")
            .toArrow()
            .flatten()
            .sort_by("doc_id")
        )
    columns, offsets = flatten_lists(sample["words.columns"])
    matrix = SparseRows(
        len(sample),
        offsets_to_parent_indices(offsets).astype(np.int32),
        columns,
        flatten_lists(sample["words.values"])[0],
    )
    targets = {
        name: sample[f"label_{i}"].fill_null(-1).to_numpy()
        for i, name in enumerate(categories)
    }
    return fit_chain(matrix, targets, sample["fold"].to_numpy())


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per input row with `doc_id` and, for each category NAME, `is_NAME` and `NAME_probability`.

    A category is flagged if the whole text or any passage scores above `threshold`, regardless of text length.
    Null texts and texts without words are scored by the intercepts. Null IDs and duplicate rows are preserved,
    other columns are ignored, and empty input produces no rows.
    """
    return_schema = ", ".join(f"p{i} double" for i in range(len(chain)))
    predict_udf = make_text_udf(
        partial(_predict, unicode_alphabet(), chain), return_schema
    )
    columns = []
    for i, name in enumerate(chain):
        probability = col(f"predicted.p{i}")
        columns += [
            (probability > threshold).alias(f"is_{name}"),
            probability.alias(f"{name}_probability"),
        ]
    scored = with_arrow_batch_limit(docs).select(
        doc_id(), predict_udf(text_or_empty()).alias("predicted")
    )
    return scored.select("doc_id", *columns)


def fit_chain(
    matrix: SparseRows, targets: dict[str, np.ndarray], fold_ids: np.ndarray
) -> ClassifierChain:
    """Fit one model per target. Target values are 0, 1, or -1 for unlabelled."""
    chain, previous_probs = {}, []
    for name, target in targets.items():
        chain[name] = _fit_category_model(matrix, previous_probs, target)
        if len(chain) == len(targets):
            break
        out_of_fold = np.zeros(matrix.height)
        for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
            fold_model = _fit_category_model(
                matrix, previous_probs, np.where(held_out, -1, target)
            )
            out_of_fold[held_out] = fold_model.probabilities(matrix, previous_probs)[
                held_out
            ]
        previous_probs.append(out_of_fold)
    return chain


def _style_counts(words: Words) -> np.ndarray:
    """Count the words, characters, letters and lowercase letters in each text."""
    in_word = words.folded > 0
    letters = [
        np.add.reduceat(mask, words.text_starts)
        for mask in (in_word, in_word & (words.folded == words.points))
    ]
    characters = np.diff(words.text_starts, append=len(words.points)) - 1
    return np.column_stack([np.diff(words.bounds), characters, *letters])


def _style_features(counts: np.ndarray, n_distinct_features: np.ndarray) -> np.ndarray:
    """Return each text's feature indices for its binned lowercase ratio, letter ratio, lexical diversity and length."""
    n_words, n_chars, n_letters, n_lowercase = counts.T
    lowercase_ratio, diversity = np.stack(
        [n_lowercase, n_distinct_features]
    ) / np.maximum(n_letters, 1)
    ratios = np.column_stack(
        [
            lowercase_ratio,
            n_letters / (n_chars + 1),
            diversity,
            np.log2(n_words + 1) / 16,
        ]
    )
    return np.minimum(ratios * _STYLE_BINS, _STYLE_BINS - 1).astype(
        np.int64
    ) + _STYLE_BINS * np.arange(ratios.shape[1])


def _prefix_counts(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Return two rows: distinct keys (text index in the high bits, prefix hash in the low bits) and their counts."""
    text_bits = text_indices[offsets_to_parent_indices(words.bounds)] << _FEATURE_BITS
    keys = [
        text_bits[word_indices]
        | np.maximum((hashes >> 64 - _FEATURE_BITS).view(np.int64), _STYLE_FEATURES)
        for word_indices, hashes in words.prefix_hashes(_PREFIX_LENGTHS)
    ]
    return np.stack(np.unique(np.concatenate(keys), return_counts=True))


def _word_features(alphabet: Alphabet, texts: pa.Array) -> SparseRows:
    prefix_counts = []
    totals = np.zeros((len(texts), 4), np.int64)
    for sections, text_indices in in_sections(texts):
        words = alphabet.words(sections)
        prefix_counts.append(_prefix_counts(words, text_indices))
        np.add.at(totals, text_indices, _style_counts(words))
    keys, counts = np.hstack(prefix_counts)
    keys, inverse = np.unique(keys, return_inverse=True)
    rows, columns = np.divmod(keys, 1 << _FEATURE_BITS)
    values = np.sqrt(
        np.minimum(
            np.bincount(inverse, counts) * _SATURATION_WORDS / totals[rows, 0], 1
        ),
        dtype=np.float32,
    )
    style = _style_features(totals, np.bincount(rows, minlength=len(texts)))
    style_rows = np.repeat(np.arange(len(texts)), style.shape[1])
    insert_at = np.searchsorted(rows, style_rows)
    return SparseRows(
        len(texts),
        *map(
            np.insert,
            (rows, columns, values),
            [insert_at] * 3,
            (style_rows, style.ravel(), 1),
        ),
    )


def _feature_lists(alphabet: Alphabet, texts: pa.Array) -> pa.Array:
    matrix = _word_features(alphabet, texts)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    columns = list_array(matrix.columns.astype(np.int32), offsets)
    values = list_array(matrix.values, offsets)
    return struct_array(columns=columns, values=values)


def _predict(alphabet: Alphabet, chain: ClassifierChain, texts: pa.Array) -> pa.Array:
    max_probs = _predict_chain(chain, _word_features(alphabet, texts))
    for passages, text_indices in split_passages(texts):
        passage_probs = _predict_chain(chain, _word_features(alphabet, passages))
        np.maximum.at(
            max_probs,
            text_indices,
            passage_probs / (passage_probs + _PASSAGE_PENALTY * (1 - passage_probs)),
        )
    return struct_array(
        **{f"p{i}": probs.copy() for i, probs in enumerate(max_probs.T)}
    )


def _predict_chain(chain: ClassifierChain, matrix: SparseRows) -> np.ndarray:
    probs = []
    for model in chain.values():
        probs.append(model.probabilities(matrix, probs))
    return np.column_stack(probs)


def split_passages(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of half-overlapping passages and their text indices, skipping texts too short to split.

    A passage ends at the next space or, if there is none nearby, at the next character boundary.
    """
    data, offsets = flatten_binary(texts)
    min_bytes = PASSAGE_BYTES * 3 // 4
    for first_split in (PASSAGE_BYTES, PASSAGE_BYTES // 2):
        positions = sizes_to_offsets(
            np.maximum(
                (np.diff(offsets) - PASSAGE_BYTES - first_split) // PASSAGE_BYTES + 1, 0
            )
        )
        parents = offsets_to_parent_indices(positions)
        positions = (
            offsets[parents]
            + first_split
            + PASSAGE_BYTES * (np.arange(len(parents)) - positions[parents])
        )
        lookahead = data[positions[:, None] + np.arange(32)]
        splits = np.sort(
            np.append(
                offsets,
                positions
                + (2 * (lookahead <= ord(" ")) + (lookahead & 0xC0 != 0x80)).argmax(
                    axis=1
                ),
            )
        )
        text_indices = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
        is_passage = (np.diff(splits) >= min_bytes) & (
            np.diff(splits) < np.diff(offsets)[text_indices]
        )
        passages, text_indices = (
            binary_array(data, splits).view(pa.string()).filter(is_passage),
            text_indices[is_passage],
        )
        yield from (
            (passages[batch], text_indices[batch])
            for batch in slice_texts_by_bytes(passages)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_design_matrix(
    matrix: SparseRows, features: np.ndarray, previous_probs: list[np.ndarray]
) -> SparseRows:
    """Select the sorted `features` columns, then append the preceding probabilities and an intercept column."""
    is_selected = np.zeros(1 << _FEATURE_BITS, bool)
    is_selected[features] = True
    selected = matrix.where(is_selected[matrix.columns])
    dense = [*previous_probs, np.ones(matrix.height)]
    dense_columns, dense_rows = np.indices((len(dense), matrix.height)).reshape(2, -1)
    return SparseRows(
        matrix.height,
        np.concatenate([selected.rows, dense_rows]),
        np.concatenate(
            [np.searchsorted(features, selected.columns), len(features) + dense_columns]
        ),
        np.concatenate([selected.values, *dense]),
    )


def _select_features(
    matrix: SparseRows, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly overrepresented in positive examples, and their log frequency ratios."""
    pos_counts, neg_counts = (
        np.bincount(
            matrix.columns[(target == label)[matrix.rows]], minlength=1 << _FEATURE_BITS
        )
        for label in (1, 0)
    )
    candidates = np.flatnonzero(pos_counts > 1)
    prior = ((target == 1).sum() + 1) / ((target >= 0).sum() + 2)
    pos_counts = pos_counts[candidates] + prior
    neg_counts = neg_counts[candidates] + 1 - prior
    log_ratios = np.log(pos_counts / prior) - np.log(neg_counts / (1 - prior))
    top = np.sort(
        np.argsort(
            -log_ratios / np.sqrt(1 / pos_counts + 1 / neg_counts), kind="stable"
        )[:_MAX_SELECTED_FEATURES]
    )
    top = top[log_ratios[top] > 0]
    return candidates[top], log_ratios[top]


def _fit_category_model(
    matrix: SparseRows, previous_probs: list[np.ndarray], target: np.ndarray
) -> CategoryModel:
    """Fit a ridge logistic regression, scaling features so that more discriminative ones are penalised less."""
    if not (target == 1).any():
        return CategoryModel(
            np.zeros(0, np.int64), np.append(np.zeros(len(previous_probs)), -np.inf)
        )
    features, log_ratios = _select_features(matrix, target)
    scales = np.concatenate([log_ratios**2 / 4, np.ones(len(previous_probs)), [10.0]])
    design = _build_design_matrix(matrix, features, previous_probs)
    design = design._replace(values=design.values * scales[design.columns]).where(
        target[design.rows] >= 0
    )
    return CategoryModel(
        features, _fit_logistic_weights(design, target, len(scales)) * scales
    )


def _fit_logistic_weights(
    design: SparseRows, target: np.ndarray, n_columns: int
) -> np.ndarray:
    """Minimise the L2-regularised log loss using Newton's method with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (
            np.logaddexp(0, logits) - target * logits
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(n_columns)
    while True:
        probs = _sigmoid(design.times(weights))
        old_loss = loss(weights)
        gradient = (
            design.transposed_times(probs - target, n_columns)
            + _RIDGE_PENALTY * weights
        )
        step = _newton_step(design, probs * (1 - probs), gradient)
        while (new_loss := loss(weights - step)) > old_loss:
            step /= 2
        weights -= step
        if old_loss - new_loss <= 1e-6 * old_loss:
            return weights


def _newton_step(
    design: SparseRows, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve `Hessian @ step = gradient` by conjugate gradients, to a relative residual of 0.1."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient
    while (residual_sq := residual @ residual) > 0.01 * gradient @ gradient:
        hessian_product = (
            design.transposed_times(curvature * design.times(direction), len(step))
            + _RIDGE_PENALTY * direction
        )
        alpha = residual_sq / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        direction = residual + residual @ residual / residual_sq * direction
    return step
