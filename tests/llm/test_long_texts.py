"""Verify that splitting long texts into chunks does not change any result."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm import arrays, language_id, simhash, toxicity
from fleetvitals.llm.words import OTHER_SCRIPT, unicode_alphabet
from tests.llm.test_byte_bpe import codecs

GRAM_SCORES = np.random.default_rng(1).integers(
    -99, 99, (3, 3, 1 << 16), dtype=np.int16
)
MODEL = language_id.LanguageModel(
    ["a", "b", "c"], GRAM_SCORES, np.ones((3, OTHER_SCRIPT + 1), bool)
)


def run_all_text_functions(texts: pa.Array) -> list:
    alphabet = unicode_alphabet()
    return [
        language_id._identify_batch(alphabet, MODEL, 100, texts).to_pylist(),
        toxicity._feature_lists(alphabet, texts).to_pylist(),
        simhash._compute_fingerprints(3, texts.cast(pa.binary())).to_pylist(),
        [list_array.to_pylist() for list_array in codecs()[0].encode(texts)],
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text("aaBcs'1.   \n\t\xa0　\x1c中é", max_size=60), min_size=1, max_size=4
    ),
    st.integers(2, 9),
)
def test_chunked_results_match_unchunked_results(texts, chunk_bytes):
    expected = run_all_text_functions(pa.array(texts))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(arrays, "TEXT_BYTES", chunk_bytes)
        assert run_all_text_functions(pa.array(texts)) == expected
