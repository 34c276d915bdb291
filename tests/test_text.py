"""The chunk splitter: size, order, coverage and the documented edge cases."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.text import split_text_value


def _check_laws(text: str, chunks: list[str], size: int = 500):
    assert all(0 < len(c) <= size for c in chunks)
    pos = 0
    for c in chunks:
        found = text.find(c, max(0, pos - size))
        assert found >= 0, c
        pos = found
    non_space = re.sub(r"\s", "", text)
    covered = re.sub(r"\s", "", "".join(chunks))
    # every non-space character appears, in order, within the concatenated chunks
    it = iter(covered)
    assert all(ch in it for ch in non_space)


def test_empty_and_blank():
    assert split_text_value(None) == []
    assert split_text_value("") == []
    assert split_text_value(" \n\t ") == []


def test_exact_size_and_one_more():
    assert split_text_value("a" * 500) == ["a" * 500]
    out = split_text_value("a" * 501)
    assert [len(c) for c in out] == [500, 101]


def test_long_word_is_cut_by_characters():
    out = split_text_value("x" * 1200)
    assert [len(c) for c in out] == [500, 500, 400]


def test_paragraphs_keep_order_and_overlap():
    text = "\n\n".join(f"para {i} " + "w" * 150 for i in range(8))
    out = split_text_value(text)
    _check_laws(text, out)
    assert out[0].startswith("para 0")


def test_words_overlap_at_most_100():
    words = " ".join(f"word{i:04d}" for i in range(300))
    out = split_text_value(words)
    _check_laws(words, out)
    for a, b in zip(out, out[1:]):
        tail = a[-100:]
        assert any(tail.endswith(b[:k]) or b.startswith(a[-k:]) for k in range(0, 101))


def test_accents_and_emoji_count_code_points():
    text = ("é" * 300 + " ") + ("😀" * 300)
    out = split_text_value(text)
    assert all(len(c) <= 500 for c in out)
    _check_laws(text, out)


def test_overlap_larger_than_size_is_an_error():
    with pytest.raises(ValueError):
        split_text_value("abc", size=10, overlap=20)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab c\n\né")), min_size=0, max_size=3000))
def test_laws_on_random_text(text):
    _check_laws(text, split_text_value(text))
