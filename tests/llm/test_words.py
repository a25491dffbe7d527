"""Test tokenization, rebatching and suffix array construction against plain Python."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparklingo.llm.suffix_array import SuffixArray
from sparklingo.llm.words import rebatch_by_size, split_words
from tests.llm.corpus import lower, words

TEXTS_STRATEGY = st.lists(st.none() | st.text("aB É\t\n\x00\x1c \U0001f600"))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_reference(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    tokens = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    assert [tokens[start:end] for start, end in pairwise(tokenized.bounds)] == [
        words(lower(t)) for t in texts
    ]
    assert len(set(tokenized.hashes())) == len(set(tokens))


@settings(deadline=None)
@given(st.lists(TEXTS_STRATEGY), st.integers(1, 500))
def test_rebatching_preserves_rows_and_exceeds_target_by_at_most_one_row(
    batches, target_bytes
):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    actual = [
        batch["text"].to_pylist()
        for batch in rebatch_by_size(input_batches, target_bytes)
    ]
    assert sum(actual, []) == sum(batches, [])
    assert all(
        len("".join(filter(None, texts[:-1])).encode()) < target_bytes
        for texts in actual
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.sampled_from([3, 1000]))
def test_suffixes_are_sorted(symbols, sentinel):
    symbols = [*symbols, sentinel]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).suffixes.tolist() == expected
