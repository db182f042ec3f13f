"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over byte embeddings. The greatest response of
each filter in a window of fixed length feeds a softmax layer. A text's
probabilities are the mean over all of its windows, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.bytetext import folded, slices
from terrace.llm.common import documents

WINDOW = 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 8, 4
#: Texts of each language that the network learns from, one window of each.
SAMPLE = 1000
UNKNOWN = "und"
#: Windows that go through the network together, so that they stay in a core's cache.
_AT_ONCE = 64


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        random = np.random.default_rng(seed)
        n = len(WIDTHS) * FILTERS
        net = cls(
            languages,
            random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            random.normal(0, 0.3, (max(WIDTHS) * EMBEDDING, n)).astype(np.float32),
            np.zeros(n, np.float32),
            random.normal(0, 0.1, (n, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )
        net.kernel *= net.reach()
        return net

    @staticmethod
    def reach() -> np.ndarray:
        """1 where a filter's width covers a place of the widest filter."""
        place = np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None]
        return (place < np.repeat(WIDTHS, FILTERS)[None, :]).astype(np.float32)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The embeddings that each place sees, and each filter's answer there."""
        embedded = self.embedding[windows]
        seen = (len(windows), windows.shape[1] - max(WIDTHS) + 1, max(WIDTHS) * EMBEDDING)
        patches = np.ascontiguousarray(np.lib.stride_tricks.as_strided(embedded, seen, embedded.strides))
        return patches, np.maximum(patches @ self.kernel + self.bias, 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of the likeliest language of each text and its probability; 0 for empty texts."""
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, data, offsets in slices(texts):
            length = np.diff(offsets)
            filled = np.flatnonzero(length)
            if not len(filled):
                continue
            windows = -(-length[filled] // WINDOW)
            firsts = np.cumsum(windows) - windows
            starts = np.repeat(offsets[filled], windows) + WINDOW * (np.arange(windows.sum()) - np.repeat(firsts, windows))
            sizes = np.minimum(np.repeat(offsets[filled + 1], windows) - starts, WINDOW)
            text = np.append(folded(data), np.zeros(WINDOW, np.uint8))
            weighed = np.empty((len(starts), len(self.languages)))
            for at in range(0, len(starts), _AT_ONCE):
                part = slice(at, at + _AT_ONCE)
                bytes_ = text[starts[part, None] + np.arange(WINDOW)]
                bytes_[np.arange(WINDOW) >= sizes[part, None]] = 0
                weighed[part] = self.probabilities(self.responses(bytes_)[1].max(axis=1)) * sizes[part, None]
            mean = np.add.reduceat(weighed, firsts, axis=0) / length[filled][:, None]
            best[first + filled], score[first + filled] = mean.argmax(axis=1), np.minimum(mean.max(axis=1), 1)
        return best, score

    def train(self, texts: pa.Array, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the cross-entropy of one window of each text."""
        windows = np.zeros((len(texts), WINDOW), np.uint8)
        for i, text in enumerate(texts.to_pylist()):
            data = np.frombuffer(text.encode()[:WINDOW], np.uint8)
            windows[i, : len(data)] = folded(data)[: len(data)]
        names = ("embedding", "kernel", "bias", "output", "output_bias")
        mean, square = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        random, step, reach = np.random.default_rng(seed), 0, self.reach()
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                step += 1
                for name, slope in self._slopes(windows[order[at : at + batch]], labels[order[at : at + batch]], reach).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope * slope - square[name])
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
                    setattr(self, name, (getattr(self, name) - rate * change).astype(np.float32))

    def _slopes(self, windows: np.ndarray, labels: np.ndarray, reach: np.ndarray) -> dict[str, np.ndarray]:
        n, wide = len(windows), max(WIDTHS)
        patches, out = self.responses(windows)
        peak = out.argmax(axis=1)
        pooled = np.take_along_axis(out, peak[:, None], axis=1)[:, 0]
        wrong = self.probabilities(pooled)
        wrong[np.arange(n), labels] -= 1
        wrong /= n
        # Only the place where a filter responds most passes its error on.
        back = (wrong @ self.output.T) * (pooled > 0)
        at_peak = patches[np.arange(n)[:, None], peak]
        embedding = np.zeros_like(self.embedding)
        spread = back[:, :, None] * self.kernel.T[None]
        for k in range(wide):
            np.add.at(embedding, windows[np.arange(n)[:, None], peak + k], spread[:, :, k * EMBEDDING : (k + 1) * EMBEDDING])
        return {
            "embedding": embedding,
            "kernel": np.einsum("nf,nfp->pf", back, at_peak) * reach,
            "bias": back.sum(axis=0),
            "output": pooled.T @ wrong,
            "output_bias": wrong.sum(axis=0),
        }


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE) -> ByteNetwork | None:
    """A network trained on up to ``per_language`` texts of each ``lang``; None if no text has one.

    The sample is the texts with the least hashes, and of each text a window
    at a place that its hash picks.
    """
    picked = F.xxhash64("text")
    start = F.pmod(picked, F.greatest(F.char_length("text") - WINDOW // 2, F.lit(1))) + 1
    usable = labelled.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    ranked = usable.select("lang", picked.alias("picked"), F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).withColumn(
        "nth", F.row_number().over(Window.partitionBy("lang").orderBy("picked"))
    )
    sample = ranked.where(F.col("nth") <= per_language).orderBy("lang", "picked").select("lang", "text").toArrow()
    if not len(sample):
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    net = ByteNetwork.new(list(languages))
    net.train(sample["text"].combine_chunks(), labels)
    return net


def language_of(text: Column, net: ByteNetwork | None) -> Column:
    """``lang_pred`` and ``score``; `und` and 0 for NULL, for a text without a letter and without a network."""

    def classify(texts: pa.Array) -> pa.Array:
        best, score = net.classify(texts)
        return pa.StructArray.from_arrays([pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown
    return F.when(text.rlike(r"\p{L}"), F.arrow_udf(classify, "lang_pred string, score double")(text)).otherwise(unknown)


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of the training."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    net = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), net).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
