import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from fleetvitals.llm.language_id import (
    decode_best_spans,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from fleetvitals.llm.queries import document_languages

# Synthetic sentences written for these tests.
ENGLISH = "the weather was fine and the children were playing with their friends"
GERMAN = "das Wetter war schön und die Kinder spielten draußen mit ihren Freunden"
RUSSIAN = "погода была хорошая и дети играли"
SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(table):
    rows = [("en", ENGLISH), ("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)]
    rows += [(None, "中文"), ("xx", None), ("yy", "12")]
    return train_language_model(table(SCHEMA, rows))


def best_total_score(scores: np.ndarray, penalty: int) -> int:
    totals = np.zeros(len(scores), np.int64)
    for word_scores in scores.T:
        totals = np.maximum(totals, totals.max() - penalty) + word_scores
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 7, 300])
def test_vectorized_decoding_matches_reference_viterbi(penalty):
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, 2000), dtype=np.int32)
    bounds = np.array([0, 0, 1, 128, 130, 130, 1900, 2000])
    spans = decode_best_spans(scores, bounds, penalty).T
    assert spans[:, 0].tolist() == [0, *(spans[:-1, 1] + 1)]
    for start, stop in pairwise(np.unique(bounds)):
        span_scores = [
            scores[label, first : last + 1].sum()
            for first, last, label in spans
            if start <= first < stop
        ]
        assert sum(span_scores) - penalty * (len(span_scores) - 1) == best_total_score(
            scores[:, start:stop], penalty
        )


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ["en", "de", "ru"]


def test_splits_multilingual_text_into_spans(documents, model):
    english_with_german_word = ENGLISH.replace("fine", "schön")
    text = f"😀 {english_with_german_word}. {GERMAN}; {RUSSIAN} – {ENGLISH}!"
    (row,) = identify_languages(documents([(1, text)]), model).collect()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == [
        (english_with_german_word, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (ENGLISH, "en"),
    ]
    assert row.lang_pred == "en"
    assert row.score == pytest.approx(
        sum(map(str.isalpha, english_with_german_word + ENGLISH))
        / sum(map(str.isalpha, text))
    )


def test_handles_edge_case_rows(documents, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ́ !"),
        (4, "中文"),
        (5, "щ"),
        (5, "щ"),
        (None, GERMAN.upper()),
    ]
    docs = documents([*rows, (6, f"{GERMAN} " * 30_000), (7, "the" * 400_000)])
    predictions = identify_languages(docs, model).collect()
    actual = Counter(
        (row.doc_id, row.lang_pred, round(row.score, 2)) for row in predictions
    )
    rejected = [(1, "und", 0), (2, "und", 0), (3, "und", 0), (4, "en", 0)]
    assert actual == Counter(
        [
            *rejected,
            (5, "ru", 1),
            (5, "ru", 1),
            (None, "de", 1),
            (6, "de", 1),
            (7, "en", 1),
        ]
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(
        row.doc_id for row in filtered_df.select("doc_id").collect()
    ) == Counter([5, 5, None, 6, 7])


def test_supports_hundreds_of_languages(table):
    rows = [
        (n, " ".join([chr(0x4E00 + n) * 3, chr(0x6000 + n) * 2] * 3), f"l{n}")
        for n in range(257)
    ]
    docs = table("doc_id long, text string, lang string", rows)
    predictions_df = identify_languages(docs.coalesce(1), train_language_model(docs))
    assert {row.doc_id: row.lang_pred for row in predictions_df.collect()} == {
        n: lang for n, _, lang in rows
    }


def test_handles_empty_inputs(table, documents, model):
    assert identify_languages(documents([]), model).count() == 0
    (row,) = identify_languages(
        documents([(1, ENGLISH)]), train_language_model(table(SCHEMA, []))
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_rows):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_rows("documents")}
    rows = document_languages(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


@cache
def grams_of(word: str) -> list[tuple[int, int]]:
    """Return the order and hash of each character n-gram of a word padded with boundary markers."""
    code_points = [0, 0, *map(ord, word), 0]
    ngrams = []
    for end in range(2, len(code_points)):
        hash_value = 1
        for order in range(3):
            hash_value = (hash_value + code_points[end - order]) * 0x9E3779B1 % 2**32
            ngrams.append((order, hash_value >> 16))
    return ngrams


def test_query_span_scores_match_python_ngram_viterbi_reference(
    spark, sample_dir, sample_rows
):
    docs = sample_rows("documents")
    counts = defaultdict(Counter)
    words = {
        doc["doc_id"]: list(re.finditer(r"[^\W\d_]+", doc["text"].lower()))
        for doc in docs
    }
    for doc in docs:
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 != 2:
            counts[doc["lang"]].update(
                ngram for word in words[doc["doc_id"]] for ngram in grams_of(word[0])
            )
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    @cache
    def score_ngram(ngram: tuple[int, int]) -> list[int]:
        freqs = [
            lang_counts[ngram] / totals[lang] for lang, lang_counts in counts.items()
        ]
        ratios = [freq * len(freqs) / sum(freqs) if any(freqs) else 1 for freq in freqs]
        return [round(math.log(0.01 + 0.99 * ratio) * 64 / 3) for ratio in ratios]

    for row in (
        document_languages(spark, str(sample_dir))
        .where("held_out AND lang_pred != 'und'")
        .collect()
    ):
        scores = np.array(
            [
                np.sum(list(map(score_ngram, grams_of(word[0]))), axis=0)
                for word in words[row.doc_id]
            ]
        ).T
        scores = np.maximum(scores - scores.max(axis=0), -6 * 64)
        span_indices = np.searchsorted(
            [span.end for span in row.spans], [word.end() for word in words[row.doc_id]]
        )
        path_score = sum(
            scores[list(counts).index(row.spans[span_idx].lang), word_idx]
            for word_idx, span_idx in enumerate(span_indices)
        )
        assert path_score - 12 * 64 * (len(row.spans) - 1) == best_total_score(
            scores, 12 * 64
        )
