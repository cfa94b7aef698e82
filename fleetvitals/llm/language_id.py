"""Span-level language identification for mixed-language texts.

The candidate languages for a word are those that use its script, and each candidate is scored by the
word's character n-grams. The Viterbi algorithm then finds the best label sequence for the whole text,
with a penalty for every language switch.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetvitals.llm.arrays import (
    sizes_to_offsets,
    in_sections,
    list_array,
    offsets_to_parent_indices,
    raise_malloc_trim_threshold,
    struct_array,
    slice_texts_by_bytes,
)
from fleetvitals.llm.frames import (
    doc_id,
    with_arrow_batch_limit,
    make_text_udf,
    text_or_empty,
)
from fleetvitals.llm.words import OTHER_SCRIPT, Alphabet, Words, unicode_alphabet

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

_MAX_NGRAM_ORDER = 3
_NGRAM_HASH_BITS = 16
# Scores are fixed-point integers with this many units per nat, so sums do not depend on summation order.
_UNITS_PER_NAT = 64
# Cap, in nats, on the evidence a single word contributes against a language that uses its script.
_MAX_WORD_EVIDENCE = 6
_WRONG_SCRIPT_SCORE = -(1 << 24)
_BACKGROUND_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.05
_LANE_WORDS = 128
# Small enough that the arrays for one batch fit in memory the allocator reuses.
_BATCH_TEXT_BYTES = 1 << 17


class LanguageModel(NamedTuple):
    languages: list[str]  # Sorted by amount of training text, descending.
    gram_scores: np.ndarray  # Indexed by language, n-gram order and n-gram hash.
    uses_script: np.ndarray  # Indexed by language and script.


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from n-gram and script counts over the full `text` of every document with a non-null `lang`.

    A language uses a script if that script accounts for at least 5% of its letters. Languages with no letters
    and the `und` label are skipped. The number of languages is unlimited; each adds 400 kB to the model.
    """
    labelled = (
        with_arrow_batch_limit(docs)
        .where(col("lang") != UNDETERMINED)
        .select("lang", text_or_empty())
    )
    batch_counts = labelled.mapInArrow(
        partial(_count_ngrams_and_scripts, unicode_alphabet()),
        "lang string, feature long, count long",
    )
    totals = (
        batch_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    lang_idx = pc.index_in(totals["lang"], languages).to_numpy()
    counts = totals["count"].to_numpy()
    feature = totals["feature"].to_numpy()
    order, bucket = np.divmod(feature, 1 << _NGRAM_HASH_BITS)
    order_totals = np.zeros((len(languages), _MAX_NGRAM_ORDER + 1))
    np.add.at(order_totals, (lang_idx, order), counts)
    freqs = counts / order_totals[lang_idx, order]
    is_ngram = order < _MAX_NGRAM_ORDER

    def to_log_score(ratio: np.ndarray | float) -> np.ndarray:
        return np.round(
            np.log(_BACKGROUND_SHARE + (1 - _BACKGROUND_SHARE) * ratio)
            * _UNITS_PER_NAT
            / _MAX_NGRAM_ORDER
        )

    likelihood_ratios = freqs / np.bincount(feature, freqs)[feature] * len(languages)
    scores = np.zeros(
        (len(languages), _MAX_NGRAM_ORDER, 1 << _NGRAM_HASH_BITS), np.int16
    )
    scores[:, *np.divmod(np.unique(feature[is_ngram]), 1 << _NGRAM_HASH_BITS)] = (
        to_log_score(0)
    )
    scores[lang_idx[is_ngram], order[is_ngram], bucket[is_ngram]] = to_log_score(
        likelihood_ratios[is_ngram]
    )
    uses_script = np.zeros((len(languages), OTHER_SCRIPT + 1), bool)
    uses_script[lang_idx[~is_ngram], bucket[~is_ngram]] = (
        freqs[~is_ngram] >= _MIN_SCRIPT_SHARE
    )
    by_size = np.argsort(-order_totals[:, _MAX_NGRAM_ORDER], kind="stable")
    return LanguageModel(
        languages.take(by_size).to_pylist(), scores[by_size], uses_script[by_size]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and the `spans` (`start`, `end`, `lang`) of `text` for each input row.

    Span offsets are zero-based code point positions with exclusive ends; `switch_penalty` is in nats. `lang_pred`
    is the language whose spans contain the most letters, with ties going to the one with more training text.
    `score` is that language's fraction of the letters multiplied by its probability on those spans.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty.
    Spans in a script that no language uses are labelled `und` and only lower the score. Very long texts are
    scored in chunks but decoded as a whole. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    predictions = with_arrow_batch_limit(docs).select(
        doc_id(), _predict_language(model, switch_penalty).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Return the rows whose `identify_languages` score is at least `min_score`, keeping all columns."""
    return with_arrow_batch_limit(docs).where(
        _predict_language(model, switch_penalty)["score"] >= min_score
    )


def _predict_language(model: LanguageModel, switch_penalty: float) -> Column:
    kernel = partial(
        _identify_batch,
        unicode_alphabet(),
        model,
        round(switch_penalty * _UNITS_PER_NAT),
    )
    return_type = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    # Every word gets one score per language, so shrink the batch size as the number of languages grows.
    return make_text_udf(
        kernel, return_type, _BATCH_TEXT_BYTES // (1 + len(model.languages) // 64)
    )(text_or_empty())


def _hash_ngrams(words: Words) -> list[np.ndarray]:
    """Hash the n-gram ending at each character, one array per order. N-grams never extend into a previous word."""
    ngram_hashes = []
    running_hash = np.uint32(1)
    shifted_chars = words.folded
    for order in range(_MAX_NGRAM_ORDER):
        running_hash = (running_hash + shifted_chars) * np.uint32(0x9E3779B1)
        ngram_hashes.append((running_hash >> (32 - _NGRAM_HASH_BITS)).astype(np.intp))
        shifted_chars = np.roll(shifted_chars, 1) * (
            shifted_chars > 0 if order else True
        )
    return ngram_hashes


def _count_ngrams_and_scripts(
    alphabet: Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch and language, yield the n-gram counts of each order followed by the letter counts per script."""
    raise_malloc_trim_threshold()
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros((_MAX_NGRAM_ORDER + 1, 1 << _NGRAM_HASH_BITS), np.int64)
            sub_batches = (
                texts[text_slice]
                for text_slice in slice_texts_by_bytes(texts, _BATCH_TEXT_BYTES)
            )
            for chunks, _ in chain.from_iterable(map(in_sections, sub_batches)):
                words = alphabet.words(chunks)
                in_or_after_word = (words.folded | np.roll(words.folded, 1)) > 0
                for order, hashes in enumerate(_hash_ngrams(words)):
                    counts[order] += np.bincount(
                        hashes[in_or_after_word], minlength=1 << _NGRAM_HASH_BITS
                    )
                np.add.at(counts[_MAX_NGRAM_ORDER], words.scripts, words.letters)
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(features)),
                    "feature": features,
                    "count": counts.ravel()[features],
                }
            )


def _compute_word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Return a (label, word) matrix of scores relative to each word's best label. The last label is `und`."""
    allowed = np.vstack([model.uses_script, ~model.uses_script.any(axis=0)]).take(
        words.scripts, axis=1
    )
    scores = np.zeros(allowed.shape, np.int32)
    ngram_hashes = _hash_ngrams(words)
    for lang_idx in np.flatnonzero(allowed[:-1].any(axis=1)):
        prefix_sums = sizes_to_offsets(
            sum(
                table[hashes]
                for table, hashes in zip(model.gram_scores[lang_idx], ngram_hashes)
            )
        )
        scores[lang_idx] = np.clip(
            prefix_sums[words.ends + 1] - prefix_sums[words.starts],
            _WRONG_SCRIPT_SCORE,
            -_WRONG_SCRIPT_SCORE,
        )
    best = scores.max(axis=0, where=allowed, initial=_WRONG_SCRIPT_SCORE)
    return np.where(
        allowed,
        np.maximum(scores - best, -_MAX_WORD_EVIDENCE * _UNITS_PER_NAT),
        _WRONG_SCRIPT_SCORE,
    )


def _viterbi_forward(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Run the Viterbi forward pass and return the best path score per (label, word), relative to that word's best.

    Words are split into lanes that are processed in parallel, each from a guessed initial state. Lanes whose
    guess was wrong are recomputed. Path scores quickly become independent of the initial state, so this
    converges to the exact result in a few passes.
    """
    num_labels, num_words = scores.shape
    padding = -num_words % _LANE_WORDS
    emissions = (
        np.pad(scores, [(0, 0), (0, padding)])
        .reshape(num_labels, -1, _LANE_WORDS)
        .transpose(2, 0, 1)
    )
    continues_text = np.pad(~is_text_start, (0, padding)).reshape(-1, _LANE_WORDS).T
    path_scores = np.empty(emissions.shape, np.int32)
    initial_states = np.zeros(emissions.shape[1:], np.int32)
    lanes = np.arange(emissions.shape[2])
    while len(lanes):
        state = initial_states.take(lanes, axis=1)
        steps = emissions.take(lanes, axis=2)
        carry_masks = continues_text.take(lanes, axis=1)
        for step, carry_mask in zip(steps, carry_masks):
            step += np.maximum(state, -penalty) * carry_mask
            step -= step.max(axis=0)
            state = step
        path_scores[:, :, lanes] = steps
        lanes = (
            np.flatnonzero(
                (path_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def decode_best_spans(
    scores: np.ndarray, word_offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Decode the best path through each text and return its spans as three rows: first word, last word and label."""
    nonempty_texts = np.flatnonzero(np.diff(word_offsets))
    is_text_start = np.zeros(scores.shape[1], bool)
    is_text_start[word_offsets[nonempty_texts]] = True
    path_scores = _viterbi_forward(scores, is_text_start, penalty)
    is_span_start = is_text_start | np.roll(path_scores < -penalty, 1, axis=1)
    span_starts = np.maximum.accumulate(
        is_span_start * np.arange(len(is_text_start), dtype=np.int32), axis=1
    )
    spans = [np.zeros((3, 0), np.int64)]
    last_word = word_offsets[nonempty_texts + 1] - 1
    while len(last_word):
        label = path_scores[:, last_word].argmax(axis=0)
        first_word = span_starts[label, last_word]
        spans.append(np.stack([first_word, last_word, label]))
        last_word = first_word[~is_text_start[first_word]] - 1
    spans = np.hstack(spans)
    return spans[:, np.argsort(spans[0])]


def _split_and_score_words(
    alphabet: Alphabet, model: LanguageModel, texts: pa.Array
) -> list[np.ndarray]:
    """Return each word's scores, letter count, and start and end character offsets in the concatenated texts."""
    parts, char_offset = [], 0
    for chunks, _ in in_sections(texts):
        words = alphabet.words(chunks)
        shift = char_offset - offsets_to_parent_indices(words.bounds)
        parts.append(
            (
                _compute_word_scores(model, words),
                words.letters,
                words.starts + shift,
                words.ends + shift,
            )
        )
        char_offset += len(words.points) - len(chunks)
    return [np.hstack(arrays) for arrays in zip(*parts)]


def _identify_batch(
    alphabet: Alphabet, model: LanguageModel, penalty: int, texts: pa.Array
) -> pa.Array:
    raise_malloc_trim_threshold()
    scores, letters_per_word, starts, ends = _split_and_score_words(
        alphabet, model, texts
    )
    text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    word_offsets = np.searchsorted(starts, text_starts)
    first_word, last_word, label = decode_best_spans(scores, word_offsets, penalty)
    span_offsets = np.searchsorted(first_word, word_offsets)
    text_idx = offsets_to_parent_indices(span_offsets)
    und_label = len(model.languages)

    letter_counts = np.zeros((len(texts), und_label + 1))
    np.add.at(
        letter_counts, (text_idx, label), np.add.reduceat(letters_per_word, first_word)
    )
    total_letters = letter_counts.sum(axis=1)
    letter_counts[:, und_label] = 0
    pred_label = np.where(total_letters > 0, letter_counts.argmax(axis=1), und_label)

    logits = np.zeros(letter_counts.shape)
    is_pred_span = label == pred_label[text_idx]
    np.add.at(
        logits,
        text_idx[is_pred_span],
        np.add.reduceat(scores, first_word, axis=1, dtype=np.int64).T[is_pred_span]
        / _UNITS_PER_NAT,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    score = (
        (letter_counts * odds)[np.arange(len(texts)), pred_label]
        / np.maximum(total_letters, 1)
        / odds.sum(axis=1)
    )

    label_names = pa.array([*model.languages, UNDETERMINED])
    base_offset = text_starts[text_idx]
    spans = struct_array(
        start=starts[first_word] - base_offset,
        end=ends[last_word] - base_offset,
        lang=label_names.take(label),
    )
    return struct_array(
        lang_pred=label_names.take(pred_label),
        score=score,
        spans=list_array(spans, span_offsets),
    )
