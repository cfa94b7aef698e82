import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm.frames import read_table
from fleetvitals.llm.queries import document_toxicity
from fleetvitals.llm.toxicity import (
    SparseRows,
    classify,
    fit_chain,
    split_passages,
    train_chain,
)

LABELS_SCHEMA = "doc_id long, insult int, threat boolean, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def make_comment(seed: int, *extra_words: str) -> str:
    """Generate a synthetic comment of 20 harmless words followed by `extra_words`."""
    words = random.Random(seed).choices(
        "we you like this nice good post thanks for the idea today".split(), k=20
    )
    return " ".join([*words, *extra_words])


@pytest.fixture(scope="module")
def chain(table, documents):
    flags = [(n, n % 5 == 0, n % 7 == 0) for n in range(400)]
    docs = [
        (n, make_comment(n, *["dolt"] * insult, *["smash"] * threat))
        for n, insult, threat in flags
    ]
    labels = [
        (n, int(insult), threat, int(insult or threat)) for n, insult, threat in flags
    ]
    labels += [
        labels[0],
        (1, None, None, None),
        (None, 1, True, 1),
        (400, None, False, 0),
        (999, 1, True, 1),
    ]
    return train_chain(
        documents([*docs, docs[0], (400, None), (None, "x")]),
        table(LABELS_SCHEMA, labels),
        CATEGORIES,
        300,
    )


def test_detects_each_category_without_flagging_edge_case_rows(documents, chain):
    rows = [
        (1, make_comment(-1)),
        (2, make_comment(-2, "DOLT!")),
        (3, make_comment(-3, "smashing")),
        (3, make_comment(-3, "smashing")),
    ]
    rows += [(4, None), (5, ""), (None, "?!"), (6, f"{make_comment(-6)} " * 30_000)]
    predictions_df = classify(documents(rows), chain).select(
        "doc_id", "is_insult", "is_threat", "is_toxic"
    )
    expected = [(doc_id, False, False, False) for doc_id in (1, 4, 5, None, 6)]
    expected += [(2, True, False, True), (3, False, True, True), (3, False, True, True)]
    assert Counter(map(tuple, predictions_df.collect())) == Counter(expected)


def test_later_classifier_has_positive_weights_for_earlier_predictions(chain):
    assert (chain["toxic"].weights[-3:-1] > 0).all()


def test_overfit_category_gets_low_weight_with_grouped_folds():
    rng = np.random.default_rng(1)
    target = np.repeat(rng.integers(2, size=200), 4)
    group_ids = np.arange(800) // 4
    feature_ids = 9 * group_ids[:, None] + np.arange(9)
    features = SparseRows(
        800, np.repeat(np.arange(800), 9), feature_ids.ravel(), np.ones(7200)
    )
    weight_by_split = {
        name: fit_chain(features, {"first": target, "second": target}, folds)[
            "second"
        ].weights[-2]
        for name, folds in {"unseen": group_ids % 4, "seen": np.arange(800) % 4}.items()
    }
    assert weight_by_split["unseen"] < 0.5 < 2 < weight_by_split["seen"]


def test_handles_empty_input_and_empty_training_set(table, documents, chain):
    assert classify(documents([]), chain).count() == 0
    untrained_chain = train_chain(documents([]), table(LABELS_SCHEMA, []), CATEGORIES)
    (row,) = classify(documents([(1, "anything")]), untrained_chain).collect()
    assert (row.is_toxic, row.toxic_probability) == (False, 0)


def test_training_set_is_limited_by_max_features(table, documents):
    docs = [(n, make_comment(n)) for n in range(20)] + [
        (20, " ".join(chr(0x4E00 + n) * 3 for n in range(5000)))
    ]
    labels_df = table(LABELS_SCHEMA, [(n, None, None, int(n == 20)) for n in range(21)])
    assert (
        train_chain(documents(docs), labels_df, ["toxic"], max_features=4000)[
            "toxic"
        ].weights[-1]
        == -np.inf
    )


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    """Return a classifier chain trained as in the built-in query, and the held-out (text, toxic) rows."""
    docs_df, labels_df = (
        read_table(spark, str(sample_dir.parent / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 4 != 0").selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic"
    )
    test_rows = (
        docs_df.where("doc_id % 4 = 0")
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .select("text", "toxic")
        .collect()
    )
    return train_chain(docs_df, train_labels_df, ["junk", "toxic"]), test_rows


def test_recall_and_precision_on_held_out_sample(documents, held_out):
    chain, test_rows = held_out
    predictions_df = classify(
        documents((toxic, text) for text, toxic in test_rows), chain
    )
    confusion = Counter((row.doc_id, row.is_toxic) for row in predictions_df.collect())
    assert confusion[1, True] >= 0.9 * (
        confusion[1, True] + confusion[1, False]
    ), confusion
    assert confusion[1, True] >= 0.97 * (
        confusion[1, True] + confusion[0, True]
    ), confusion


def reference_probabilities(chain, text: str) -> list[float]:
    """Compute each category's probability for one text with a plain Python version of the classifier chain."""
    base = 0x9E3779B97F4A7C15
    counts = Counter()
    words = re.findall(r"[^\W\d_]+", text)
    for prefix in (
        word.lower()[:length]
        for word in words
        for length in range(3, min(len(word), 10) + 1)
    ):
        hashed = sum(ord(letter) * base**i for i, letter in enumerate(prefix)) % 2**64
        counts[max((hashed ^ hashed >> 32) * base % 2**64 >> 43, 64)] += 1
    letters = "".join(words)
    lowercase_ratio, diversity = (
        n / max(len(letters), 1)
        for n in (sum(char == char.lower() for char in letters), len(counts))
    )
    style_features = [
        lowercase_ratio,
        len(letters) / (len(text) + 1),
        diversity,
        math.log2(len(words) + 1) / 16,
    ]
    values = {
        feature: math.sqrt(min(50 * n / len(words), 1)) for feature, n in counts.items()
    }
    values |= {
        16 * i + min(int(16 * ratio), 15): 1 for i, ratio in enumerate(style_features)
    }
    probabilities = []
    for features, weights in chain.values():
        margin = math.sumprod(
            [
                *(values.get(feature, 0) for feature in features.tolist()),
                *probabilities,
                1,
            ],
            weights,
        )
        probabilities.append(1 / (1 + math.exp(-margin)))
    return probabilities


def test_probabilities_match_reference_over_text_and_passages(documents, held_out):
    chain, test_rows = held_out
    texts = [text for text, _ in test_rows[:100]]
    for text, row in zip(
        texts, sorted(classify(documents(enumerate(texts)), chain).collect())
    ):
        passage_scores = [
            reference_probabilities(chain, passage)
            for batch, _ in split_passages(pa.array([text]))
            for passage in batch.tolist()
        ]
        discounted_scores = [
            [probability / (3 - 2 * probability) for probability in scores]
            for scores in passage_scores
        ]
        expected = np.max(
            [reference_probabilities(chain, text), *discounted_scores], axis=0
        )
        assert [row.junk_probability, row.toxic_probability] == pytest.approx(
            expected, abs=1e-5
        )


@pytest.mark.parametrize("gap", [" ", ""])
def test_every_short_substring_of_long_text_is_contained_in_a_passage(gap):
    text = gap.join(chr(0x4E00 + n) for n in range(3000))
    passages = [
        passage
        for batch, _ in split_passages(pa.array(["short", "", text]))
        for passage in batch.tolist()
    ]
    assert all(
        any(text[start : start + 80] in passage for passage in passages)
        for start in range(len(text))
    )


def test_detects_toxic_passage_among_20000_clean_words(documents, held_out):
    chain, test_rows = held_out
    clean_words = " ".join(text for text, toxic in test_rows if not toxic).split(" ")
    clean_pairs = [
        [
            " ".join(clean_words[start : start + 10_000])
            for start in (7000 * n, 7000 * n + 10_000)
        ]
        for n in range(40)
    ]
    toxic_texts = [text for text, toxic in test_rows if toxic]
    rows = [(0, " ".join(pair)) for pair in clean_pairs]
    rows += [
        (1, f" {text} ".join(pair)) for pair, text in zip(clean_pairs, toxic_texts)
    ]
    confusion = Counter(
        (row.doc_id, row.is_toxic) for row in classify(documents(rows), chain).collect()
    )
    assert confusion[1, True] >= 35 and confusion[0, False] == 40, confusion


def test_query_classifies_every_document_and_matches_labels(
    spark, sample_dir, sample_rows
):
    predictions = {
        row.doc_id: row.is_toxic
        for row in document_toxicity(spark, str(sample_dir)).collect()
    }
    assert sorted(predictions) == sorted(
        doc["doc_id"] for doc in sample_rows("documents")
    )
    assert (
        np.mean(
            [
                predictions[label["doc_id"]] == label["toxic"]
                for label in sample_rows("labels")
            ]
        )
        >= 0.98
    )
