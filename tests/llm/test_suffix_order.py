"""The suffix sorter against plain sorting."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from eventlens.llm.suffix_order import sort_suffixes


@given(st.integers(1, 5).flatmap(lambda top: st.lists(st.integers(1, top), max_size=60)))
def test_suffixes_are_in_order(symbols):
    text = [*symbols, 0]
    assert sort_suffixes(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_one_long_run_and_a_repeated_word():
    for text in ([7] * 3000 + [0], [3, 1, 2] * 700 + [0]):
        assert sort_suffixes(text) == sorted(range(len(text)), key=lambda i: text[i:])
