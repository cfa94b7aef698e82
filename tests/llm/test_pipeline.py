import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetvitals.llm.frames import resolve_tokenizer_path
from fleetvitals.llm.queries import PACKING_TOKENIZER

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic test value, not a real credential.
FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["th", "er", "on", "an", "re", "in", "ed"], k=3))
        for _ in range(num_words)
    )


@pytest.fixture
def corpus(table, tmp_path):
    """Return a function that writes texts to a Parquet documents table and returns the data directory."""

    def write_corpus(texts: dict[int, str | None]) -> str:
        rows = [
            (doc_id, text, "en" if doc_id < 20 else None, None, None)
            for doc_id, text in texts.items()
        ]
        table(SCHEMA, rows + rows[:1]).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_corpus


def assert_packed_tokens(spark, data_dir: str, expected_texts: dict[int, str]) -> None:
    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "start").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.tokens, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus):
    passage = generate_text(0, 51)
    texts = {
        1: generate_text(1, 3000),
        2: generate_text(1, 3000) + " anon",
        3: f"therer;{passage};onon",
        4: f"inin,{passage},rere",
    }
    texts |= {
        5: f'{generate_text(5, 40)} token = "{FAKE_TOKEN}"',
        6: generate_text(6, 50),
        20: None,
        21: "12 34",
        22: "только кириллица",
    }
    expected = {
        1: texts[1],
        3: "therer;;onon",
        4: "inin,,rere",
        5: texts[5].replace(FAKE_TOKEN, "[SECRET]"),
        6: texts[6],
    }
    assert_packed_tokens(spark, corpus(texts), expected)


def test_preserves_code_and_long_texts_in_corpus_without_labels_or_sources(
    spark, table, tmp_path
):
    code = "def mean(values: Dict[int, float], ignoreTrailingWhiteSpace=ignoreTrailingWhiteSpace): key = _sin(x2pi)"
    texts = {1: generate_text(1, 200_000), 2: code, 3: None}
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    table("doc_id long, text string, lang string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_packed_tokens(spark, str(tmp_path), texts | {3: ""})


def test_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus({})).count() == 0
