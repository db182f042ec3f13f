"""Grade texts by ordinal regression on rated documents.

A cumulative-link model scores a text by one weight for each hashed word and
compares the score with ordered thresholds. All grades share the weights. The
model gives the expected grade and the probability of reaching a grade, by
which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.bytetext import slices, word_hashes, word_spans
from terrace.llm.common import documents
from terrace.sources.tables import read_table

_BITS = 18
#: Rated texts that the model learns from: those whose ids have the least hashes.
SAMPLE = 6_000
#: Words in fewer of the sampled texts have no weight.
LEAST_TEXTS = 4
#: A text stutters when more than this share of its words repeat the one before.
_STUTTER = 0.2
_ALPHANUMERIC = np.array([chr(i).isalnum() for i in range(128)] + [True] * 128)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, rows and hashed features of some texts at a time; a feature counts once a text.

    Features are the words, the pairs of marks that words end with, and whether
    many words repeat the one before.
    """
    for first, data, offsets in slices(texts):
        words, rows = word_hashes(data, offsets)
        starts, ends = word_spans(data, offsets)
        marks = (data[ends - 1] < 128) & ~_ALPHANUMERIC[data[ends - 1]] & (data[ends - 1] == data[ends - 2]) & (ends - starts > 1)
        same = np.bincount(rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])], minlength=len(offsets))
        again = np.flatnonzero(same > _STUTTER * np.bincount(rows, minlength=len(offsets)))
        owners = np.concatenate([rows, rows[marks], again]).astype(np.uint64)
        hashed = np.concatenate([words >> np.uint64(64 - _BITS), data[ends[marks] - 1].astype(np.uint64), np.zeros(len(again), np.uint64)])
        keys = np.unique((owners << np.uint64(_BITS)) | hashed)
        yield first, (keys >> np.uint64(_BITS)).astype(np.int64), (keys & np.uint64((1 << _BITS) - 1)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """``weights`` of hashed words and the rising ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """For each score the probability of every grade above 0 or a higher one."""
        return _sigmoid(scores[:, None] - self.thresholds)

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, rows, words in features(texts):
            found = np.bincount(rows, self.weights[words])
            out[first : first + len(found)] = found
        return out


def fit_grades(rows: np.ndarray, words: np.ndarray, grades: np.ndarray, epochs: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> GradeModel:
    """Adam on the likelihood of ``grades``; text ``rows[i]`` holds ``words[i]``.

    Weights are 0 or less: a word can only speak against a text. Short texts
    would otherwise fall behind for want of words that speak for them.
    The steps between thresholds are exponentials, which keeps them in order.
    """
    n, top = len(grades), int(grades.max())
    common = np.bincount(words, minlength=1 << _BITS) >= LEAST_TEXTS
    rows, words = rows[common[words]], words[common[words]]
    used, at = np.unique(words, return_inverse=True)
    above = np.array([np.clip((grades >= k).mean(), 0.01, 0.99) for k in range(1, top + 1)])
    start = np.log(1 / above - 1)
    steps = np.log(np.maximum(np.diff(start), 0.1))
    x = np.concatenate([np.zeros(len(used)), start[:1], steps])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, epochs + 1):
        weights, gaps = x[: len(used)], np.exp(x[len(used) + 1 :])
        thresholds = x[len(used)] + np.append(0, np.cumsum(gaps))
        reach = _sigmoid(np.bincount(rows, weights[at], n)[:, None] - thresholds)
        full = np.concatenate([np.ones((n, 1)), reach, np.zeros((n, 1))], axis=1)
        slope = full * (1 - full)
        i = np.arange(n)
        likely = np.maximum(full[i, grades] - full[i, grades + 1], 1e-9)
        by_score = -(slope[i, grades] - slope[i, grades + 1]) / likely / n
        by_threshold = np.zeros((n, top + 2))
        by_threshold[i, grades] += slope[i, grades] / likely / n
        by_threshold[i, grades + 1] -= slope[i, grades + 1] / likely / n
        by_threshold = by_threshold.sum(axis=0)[1:-1]
        tails = np.cumsum(by_threshold[::-1])[::-1]
        change = np.concatenate([np.bincount(at, by_score[rows], len(used)) + penalty * np.sign(weights), tails[:1], tails[1:] * gaps])
        mean += 0.1 * (change - mean)
        square += 0.01 * (change * change - square)
        x = x - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        x[: len(used)] = np.minimum(x[: len(used)], 0)
    model = np.zeros(1 << _BITS, np.float32)
    model[used] = x[: len(used)]
    return GradeModel(model, x[len(used)] + np.append(0, np.cumsum(np.exp(x[len(used) + 1 :]))))


def learn(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel | None:
    """A model from up to ``sample`` rated documents (``doc_id``, ``grade`` from 0 up); None without any.

    Of several ratings the lowest counts. Ratings without an id or grade, and
    those of missing or NULL texts, are left out.
    """
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, words in features(batch.column("text")):
                ends = np.flatnonzero(np.append(rows[1:] != rows[:-1], True)) + 1 if len(rows) else np.zeros(0, np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(words, pa.int32()))
                grades = batch.column("grade").take(pa.array(first + rows[ends - 1]))
                yield pa.RecordBatch.from_arrays([grades, lists], ["grade", "words"])

    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("grade", "text")
    found = texts.mapInArrow(hashed, "grade int, words array<int>").toArrow().combine_chunks()
    if not len(found):
        return None
    words = pa.chunked_array(found["words"]).combine_chunks()
    grades = found["grade"].to_numpy()
    if not grades.max():
        return None
    rows = np.repeat(np.arange(len(grades)), np.diff(words.offsets.to_numpy()))
    return fit_grades(rows, words.flatten().to_numpy().astype(np.int64), grades)


def graded(text: Column, model: GradeModel | None) -> Column:
    """``expected_grade`` and ``p_top``, the probability of the highest grade.

    A NULL, empty or blank text has grade 0 for certain; without a model
    nothing is known and both are NULL.
    """
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("p_top"))

    def grade(texts: pa.Array) -> pa.Array:
        reach = model.reach(model.scores(texts))
        return pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])], ["expected_grade", "p_top"])

    nothing = F.struct(F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("p_top"))
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.arrow_udf(grade, "expected_grade double, p_top double")(text)).otherwise(nothing)


def text_grades_job(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Expected grade of every document, and whether it is likely to have the top grade.

    The ratings give a text one point for quality and one for not being toxic.
    """
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    model = learn(docs, labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade")))
    found = docs.select("doc_id", graded(F.col("text"), model).alias("found")).select("doc_id", "found.*")
    return found.withColumn("kept", F.coalesce(F.col("p_top") >= threshold, F.lit(True)))
