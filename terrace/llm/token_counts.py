"""Number of tokens of a text under a byte-pair vocabulary, without the tokens themselves.

A word starts as one symbol per byte. The adjacent pair that the vocabulary
ranks lowest is joined, leftmost first, until no pair is left that it knows. A
heap hands out the pairs and a linked list holds the symbols, so a word of n
bytes takes n log n steps however long it is. Every join takes one symbol away:
the tokens are the bytes minus the joins.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import ByteLevel

from terrace.llm.common import documents

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
#: Words whose counts a task remembers, and characters of a text that are split into words at a time.
_WORDS, _PIECE = 1 << 20, 1 << 20


def joins(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many pairs of ``symbols`` are joined; the list is used up."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    joined = 0
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if j == end or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # One of the two has been joined since.
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        after[i] = k = after[j]
        joined += 1
        if k < end:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[pair], i))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[pair], h))
    return joined


def _pieces(text: str) -> Iterator[str]:
    """``text`` cut at blanks, which no word contains."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


@cache
def counter(vocabulary: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text.

    ``vocabulary`` is the JSON of a lower-case vocabulary with word ends. Its
    special tokens, where they stand in a text, count as one each.
    """
    parts = json.loads(vocabulary)
    ranks = {tuple(pair): rank for rank, pair in enumerate(parts["model"]["merges"])}
    word_end = parts["model"]["end_of_word_suffix"]
    word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    special = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")
    as_symbols = ByteLevel(add_prefix_space=False, use_regex=False)
    small_letters = Sequence([NFC(), Lowercase()])

    @lru_cache(_WORDS)
    def word_tokens(text: str) -> int:
        symbols = list(as_symbols.pre_tokenize_str(text)[0][0])
        symbols[-1] += word_end
        return len(symbols) - joins(symbols, ranks)

    def tokens(text: str) -> int:
        parts = special.split(text)
        total = len(parts) - 1
        for piece in (p for part in parts for p in _pieces(part)):
            small = piece.lower() if piece.isascii() else small_letters.normalize_str(piece)
            total += sum(map(word_tokens, word.findall(small)))
        return total

    return tokens


def n_tokens(text: Column, vocabulary: str) -> Column:
    """Tokens of the whole ``text``, 0 if it is NULL, empty or blank; ``vocabulary`` is the content of its file."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(vocabulary)).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``over_limit``, which replace columns of those names.

    Repeated rows get equal counts; an empty table stays empty.
    """
    return docs.withColumn("n_tokens", n_tokens(docs["text"], vocabulary)).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context of 2,048 tokens.

    ``tokenizer_dir`` holds the vocabulary; by default ``TOKENIZER_DIR`` names it. Only Spark's driver reads the file.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    counted = with_token_counts(documents(spark, data_dir), vocabulary)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", "over_limit")
