"""Find benchmark passages in documents by the q-gram lemma.

A copy of a passage with at most k edits shares all but k * q of the passage's
q-grams with it, and they lie within 2 * k diagonals of each other (place in
the text less place in the passage). Shared q-grams are counted in bands of
diagonals that overlap by half, so one band holds them all. Only regions with
enough of them are aligned, inside their band.

Texts are compared by their letters and digits in lower case, as UTF-8 bytes:
other case, white space or punctuation does not hide a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.bytetext import eights, folded, slices
from terrace.llm.common import documents, written
from terrace.sources.tables import read_table

Q = 8
#: Edits that a copy may have, as a share of the passage's letters and digits.
EDITS = 0.1
#: Bytes of benchmark text that a task holds at a time.
BLOCK_BYTES = 1 << 20
#: Shared q-grams that are counted at a time.
PART = 1 << 21
LEAK = "array<struct<item_id:bigint,edits:int>>"
_U = np.uint64
_SPREAD = _U(0x9E3779B97F4A7C15)


def compared(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The compared bytes of ``data``, with 8 zero bytes behind them, and the row offsets among them."""
    low = folded(data)[:-8]
    keep = (low >= 128) | ((low - np.uint8(97)) < 26) | ((low - np.uint8(48)) < 10)
    upto = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=upto[1:])
    return np.append(low[keep], np.zeros(8, np.uint8)), upto[offsets]


@dataclass
class PassageIndex:
    """The q-grams of a block of passages, sorted, and what each passage allows."""

    items: np.ndarray
    passages: list[bytes]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, items: np.ndarray, texts: pa.Array) -> PassageIndex:
        """Passages with fewer than ``Q`` compared bytes are left out: chance alone would find them."""
        names, passages, grams, owners, places = [], [], [], [], []
        for first, data, offsets in slices(texts):
            text, at = compared(data, offsets)
            for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                if b - a >= Q:
                    grams.append(eights(text)[a : b - Q + 1])
                    owners.append(np.full(b - a - Q + 1, len(passages)))
                    places.append(np.arange(b - a - Q + 1))
                    passages.append(text[a:b].tobytes())
                    names.append(items[first + i])
        if not passages:
            empty = np.zeros(0, np.int64)
            return cls(empty, [], empty.astype(_U), empty, empty, np.zeros(1 << 20, bool))
        gram = np.concatenate(grams)
        order = np.argsort(gram, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[(gram * _SPREAD) >> _U(44)] = True
        return cls(np.array(names), passages, gram[order], np.concatenate(owners)[order], np.concatenate(places)[order], seen)

    def __post_init__(self) -> None:
        length = np.array([len(p) for p in self.passages], np.int64)
        # With more edits than this a copy might share no q-gram at all.
        self.edits = np.minimum((length * EDITS).astype(np.int64), (length - Q) // Q)
        self.least = length - Q + 1 - self.edits * Q
        self.width = np.ceil(np.log2(2 * self.edits + 2)).astype(np.int64)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, dict[int, int]]:
        """For each row with a passage, the least edits of each passage in it."""
        text, at = compared(data, offsets)
        loads = eights(text)[:-1]
        hits = np.flatnonzero(self.seen[(loads * _SPREAD) >> _U(44)])
        low, high = (np.searchsorted(self.grams, loads[hits], side) for side in ("left", "right"))
        times = high - low
        hits, low, times = hits[times > 0], low[times > 0], times[times > 0]
        if not len(hits):
            return {}
        bands, counts = self._shared(hits, low, times)
        enough = counts >= self.least[bands >> 40]
        found: dict[int, dict[int, int]] = {}
        for key in bands[enough].tolist():
            i, start = key >> 40, ((key & ((1 << 40) - 1)) << int(self.width[key >> 40])) - (1 << 31)
            size, span = len(self.passages[i]), 2 << int(self.width[i])
            end = min(start + size + span, int(at[-1]))
            first, last = np.searchsorted(at, [max(start, 0), end - 1], "right") - 1
            for row in range(int(first), int(last) + 1):
                a, b = max(start, int(at[row])), min(end, int(at[row + 1]))
                if b - a >= size - self.edits[i] and found.get(row, {}).get(i, 1) > 0:
                    edits = banded_edits(self.passages[i], text[a:b], a - start, span, self.edits[i])
                    if edits <= min(self.edits[i], found.get(row, {}).get(i, edits)):
                        found.setdefault(row, {})[i] = edits
        return found

    def _shared(self, hits: np.ndarray, low: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals with the q-grams that they share.

        A text and a passage of few different q-grams share very many. They are
        counted part by part, so that memory doesn't grow with their number.
        """
        upto = np.cumsum(times)
        ends = np.unique(np.append(np.searchsorted(upto, np.arange(PART, upto[-1], PART)) + 1, len(hits)))
        bands, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for a, b in zip(np.append(0, ends[:-1]), ends):
            n = times[a:b]
            entry = np.repeat(low[a:b] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
            item = self.item[entry]
            band = (np.repeat(hits[a:b], n) - self.place[entry] + (1 << 31)) >> self.width[item]
            found, shared = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_counts=True)
            if len(bands):
                found, at = np.unique(np.concatenate([bands, found]), return_inverse=True)
                shared = np.bincount(at, np.concatenate([counts, shared])).astype(np.int64)
            bands, counts = found, shared
        return bands, counts

    def leaks(self, texts: pa.Array) -> pa.Array:
        out: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        for first, data, offsets in slices(texts):
            for row, items in self.find(data, offsets).items():
                out[first + row] = [{"item_id": int(self.items[i]), "edits": int(e)} for i, e in sorted(items.items())]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))


def banded_edits(passage: bytes, region: np.ndarray, skipped: int, span: int, most: int) -> int:
    """Least edits that turn ``passage`` into a part of ``region``, on ``span`` diagonals; any number above ``most`` if more.

    ``region`` begins ``skipped`` places after the band does.
    """
    if passage in region.tobytes():
        return 0
    size = len(passage)
    text = np.full(size + span + 1, -1, np.int16)
    text[skipped : skipped + len(region)] = region[: size + span + 1 - skipped]
    steps = np.arange(span + 1)
    cost = np.zeros(span + 1, np.int64)
    for i, letter in enumerate(passage):
        moved = cost + (text[i : i + span + 1] != letter)
        np.minimum(moved[:-1], cost[1:] + 1, out=moved[:-1])
        cost = np.minimum.accumulate(moved - steps) + steps
        if i % 8 == 7 and cost.min() > most:
            break
    return int(cost.min())


def passage_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes over all passages, each of about ``BLOCK_BYTES``; rows without an id or text are left out."""
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for i in range(blocks):
        block = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        yield PassageIndex.build(block["item_id"].to_numpy(), pa.chunked_array(block["text"]).combine_chunks())


def with_leaks(docs: DataFrame, index: PassageIndex) -> DataFrame:
    """All columns of ``docs`` in ``document`` and the passages of one block found in ``text``."""

    def leaks(text: pa.Array) -> pa.Array:
        return index.leaks(text)

    found = F.arrow_udf(leaks, LEAK)
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), found(docs["text"]).alias("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage; NULL and empty texts stay.

    Passages without an id count like all others.
    """
    benchmark = benchmark.withColumn("item_id", F.coalesce("item_id", F.lit(-1)))
    for i, index in enumerate(passage_blocks(benchmark)):
        docs = with_leaks(written(docs, "clean-documents") if i else docs, index).where(F.size("leaks") == 0).select("document.*")
    return docs


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark passage that it holds, with the edits between them.

    A passage without an id can't be named and is left out. Equal documents get
    equal rows. Long texts of few different letters take time, but no more memory.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = None
    for index in passage_blocks(read_table(spark, data_dir, "benchmark")):
        rows = with_leaks(docs, index).select("document.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
        rows = written(rows, "benchmark-leaks")
        found = rows if found is None else found.unionByName(rows)
    return found
