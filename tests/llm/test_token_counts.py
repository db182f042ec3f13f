import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from madeup import prose
from tokenizers import Tokenizer

from terrace.llm.token_counts import VOCABULARY, counter, joins, with_token_counts

with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
    JSON = file.read()
LIBRARY = Tokenizer.from_str(JSON)


def library_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeinrst'AES 01<|>\n\t́ßΣİ中\U0001f600"), st.characters(max_codepoint=0x2FFF)), max_size=60))
def test_counts_are_those_of_the_library(text):
    assert counter(JSON)(text) == library_count(text)


@pytest.mark.parametrize("text", ["a<|endoftext|>b <|STARTOFTEXT|><|startoftext|>", "ab" * 50_000, "word " * 300_000, "we'll IT'S"])
def test_special_strings_and_long_texts(text):
    assert counter(JSON)(text) == library_count(text)


def test_the_lowest_rank_goes_first_and_the_leftmost_of_equals():
    assert joins(list("abab"), {("a", "b"): 1, ("ab", "ab"): 0}) == 3
    assert joins(list("aaa"), {("a", "a"): 0}) == 1
    assert joins(list("abc"), {("b", "c"): 0, ("a", "b"): 1}) == 1
    assert joins([], {}) == joins(["a"], {}) == 0


def test_documents_of_every_kind(spark, odd_docs, no_docs):
    got = with_token_counts(odd_docs.withColumn("n_tokens", odd_docs["text"]), JSON, limit=100).select("text", "n_tokens", "over_limit")
    assert [tuple(r) for r in got.collect()] == [(r.text, n := library_count(r.text), n > 100) for r in odd_docs.collect()]
    assert with_token_counts(no_docs, JSON).count() == 0
    assert library_count(prose(1)) > 60
