import random
import re
from collections import Counter, defaultdict

import pytest

from fleetvitals.llm.frames import read_table
from fleetvitals.llm.spelling import (
    count_words,
    group_spelling_variants,
    extract_word_occurrences,
)


def brute_force_spelling_groups(counts: dict[str, int]) -> set[tuple]:
    """Compute the expected groups by enumerating every single-character deletion and substitution of each word."""
    alphabet = {letter for word in counts for letter in word}
    neighbors = defaultdict(set)
    for word in counts:
        edits = (
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ["", *alphabet]
        )
        for other in filter(counts.__contains__, edits):
            if other != word:
                neighbors[word].add(other)
                neighbors[other].add(word)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return {
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    }


def tokenize(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def count_frequent_words(words: list[str]) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if n >= 2 and len(word) >= 7}


def assert_matches_brute_force(groups_df, counts: dict[str, int]) -> None:
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        brute_force_spelling_groups(counts)
    )


@pytest.mark.parametrize("block_words", [3, 4096])
def test_dense_vocabulary_groups_are_independent_of_block_size(table, block_words):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abé", k=rng.randrange(8))): 10 ** rng.randrange(6)
        for _ in range(2000)
    }
    words_df = table("word string, n long", list(counts.items()))
    assert_matches_brute_force(
        group_spelling_variants(words_df, block_words=block_words), counts
    )


def test_handles_large_alphabet_and_very_long_words(table):
    rng, long_word = random.Random(2), "ab" * 1500
    counts = {
        "".join(chr(0x1F600 + rng.randrange(70)) for _ in range(2)): rng.choice([2, 50])
        for _ in range(300)
    }
    counts |= {long_word: 2, long_word + "b": 20, long_word[1:]: 3, "ba" * 1500: 40}
    assert_matches_brute_force(
        group_spelling_variants(table("word string, n long", list(counts.items()))),
        counts,
    )


def test_handles_ties_ratio_threshold_chained_corrections_and_invalid_rows(table):
    rows = [
        ("speling", 1),
        ("speling", 1),
        ("spelling", 20),
        ("spelting", 20),
        ("spellings", 200),
        ("spellinsg", 19),
    ]
    rows += [("spilting", 199), (None, 5), ("spelding", None), ("spelping", 0)]
    assert sorted(
        map(
            tuple, group_spelling_variants(table("word string, n long", rows)).collect()
        )
    ) == [
        ("speling", "spelling", "spellings", 2, 2, 20),
        ("spelling", "spellings", "spellings", 20, 4, 200),
        ("spellings", None, "spellings", 200, 1, None),
        ("spellinsg", None, "spellinsg", 19, 1, None),
        ("spelting", None, "spelting", 20, 3, None),
        ("spilting", None, "spilting", 199, 1, None),
    ]


def test_counts_words_in_edge_case_documents(documents):
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉLÉPHANT Éléphant a×b÷cdef"),
        (3, "sixsix sixsix7 under_scored ĀbcdefghĀ"),
    ] * 2
    rows += [(4, "lengthy " * 200_000 + "closing"), (5, "Closing once-only")]
    actual = dict(count_words(extract_word_occurrences(documents(rows))).collect())
    assert actual == count_frequent_words(
        [token for _, text in rows for token in tokenize(text)]
    )
    assert actual.keys() == {
        "ÉlÉphant",
        "Éléphant",
        "a×b÷cdef",
        "bcdefgh",
        "lengthy",
        "closing",
    }


def test_empty_input_returns_no_groups(documents):
    assert (
        group_spelling_variants(
            count_words(extract_word_occurrences(documents([])))
        ).count()
        == 0
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    groups_df = group_spelling_variants(
        count_words(
            extract_word_occurrences(read_table(spark, str(sample_dir), "documents"))
        )
    )
    tokens = [
        token for doc in sample_rows("documents") for token in tokenize(doc["text"])
    ]
    assert_matches_brute_force(groups_df, count_frequent_words(tokens))
