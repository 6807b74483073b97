"""Compare the array helpers with pure Python reference results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.arrays import slices_by_budget
from shelfmark.llm.words import Words, text_chunks

TEXTS = st.lists(st.none() | st.text("ab \n\0é🍋", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 2000))
def test_tokens_and_hashes_are_independent_of_context_and_chunking(texts, budget):
    tokens, hashes, counts = [], [], []
    for chunk in text_chunks(pa.array(texts, pa.string()), budget):
        words = Words.of(chunk)
        tokens += words.strings().to_pylist()
        hashes += words.hashes().tolist()
        counts += words.counts.tolist()
    expected = [re.findall(r"[^ \n]+", text or "") for text in texts]
    assert counts == [len(words) for words in expected]
    assert tokens == [word for words in expected for word in words]
    assert len({*zip(tokens, hashes)}) == len({*tokens}) == len({*hashes})


def test_slices_respect_budget_and_cover_all_elements():
    slices = list(slices_by_budget(np.array([3, 3, 9, 1, 1, 5]), 6))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]
