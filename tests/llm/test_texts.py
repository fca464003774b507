import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparekeep.llm.arrays import lengths_to_offsets, portions, sliding_argmin
from sparekeep.llm.texts import PUNCTUATION_SPLIT_TABLE, WHITESPACE_SPLIT_TABLE, Texts

TEXTS = st.lists(
    st.none() | st.text("aAzZ09é中 \t\n\x0b\x1f\x00.,_@[`{", max_size=40), max_size=8
)
PATTERNS = {
    WHITESPACE_SPLIT_TABLE: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_SPLIT_TABLE: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_word_hashes_are_equal_iff_words_are_equal(texts, split_table):
    expected = [
        re.findall(PATTERNS[split_table], (text or "").encode().lower())
        for text in texts
    ]
    actual = Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).words(split_table)
    assert actual.counts().tolist() == list(map(len, expected))
    words = sum(expected, [])
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 9))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert sliding_argmin(np.array(values, np.uint64) << 32, width).tolist() == expected


def test_chunks_cover_all_lists_and_isolate_oversized_list():
    chunks = portions(lengths_to_offsets([2, 0, 3, 20, 0, 4, 4]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
