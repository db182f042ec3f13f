"""Hard negatives for contrastive training: rows that come close to an anchor but carry another label.

An anchor's positives are its best rows of the same label. A negative for a
positive scores between two shares of the positive's own score. These windows
overlap, so their upper limits cut the scores into disjoint slots. It is enough
to keep the best few rows of each slot: those of a window are the best of its own
slot and all lower ones, which one sorted list per anchor answers for every window.

Every row meets every anchor, in blocks of a matrix product. Scores are whole
numbers, so the product is exact. A first look at a sixteenth of the rows sets a
floor for each slot; tasks then return only rows that may still be among the best,
however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.common import written

POSITIVES, NEGATIVES = 5, 3
#: A negative has at least and at most these percentages of its positive's score.
LOW, HIGH = 50, 95
SCALE = 256
#: Products of vectors below this length are exact in doubles.
MAX_LENGTH = 1 << 26
#: Anchors that a task compares its rows with in one pass, and rows or anchors in a block.
_ANCHORS, _BLOCK = 100_000, 1024
_FIRST_LOOK = 16
_FOUND = "anchor_id long, slot int, score long, vec_id long"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: the ``embedding`` times ``scale``, rounded down.

    Rows take no part if they have no ``vec_id`` or label, no vector, a component
    that is NULL or not finite, or a scaled length of ``MAX_LENGTH`` or more.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return usable.select("vec_id", "label", vector.alias("vector")).where(length < MAX_LENGTH)


@dataclass(frozen=True)
class Anchors:
    """Anchors with the upper limits of their slots, highest first and filled up with -inf, and the slots' floors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    ceilings: np.ndarray
    floors: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros, longer ones are cut off."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[row[at < width], at[at < width]] = column.flatten().to_numpy()[at < width]
    return out


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt((vectors**2).sum(axis=1).max(initial=0)))


def _best_of_task(anchors: Anchors, same_label: bool, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows for each slot of each anchor; equal scores go to the smaller ``vec_id``."""
    n_slots, width = anchors.ceilings.shape[1], anchors.vectors.shape[1]
    floors = anchors.floors.copy()
    lowest = (anchors.ceilings > -np.inf).sum(axis=1) - 1
    firsts = range(0, len(anchors.ids), _BLOCK)
    held = {first: np.zeros((3, 0), np.int64) for first in firsts}  # slot of an anchor, score, row
    reach = _longest(anchors.vectors)
    for batch in batches:
        all_ids, all_labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        for start in range(0, len(all_ids), _BLOCK):
            rows = slice(start, start + _BLOCK)
            ids, labels, vectors = all_ids[rows], all_labels[rows], _matrix(batch.column("vector")[rows], width)
            # No sum on the way is longer than the product of the lengths, so single precision is often exact too.
            exact = np.float32 if reach * _longest(vectors) < 1 << 24 else np.float64
            vectors = vectors.astype(exact).T
            for first in firsts:
                block = slice(first, first + _BLOCK)
                scores = anchors.vectors[block].astype(exact) @ vectors
                least = np.take_along_axis(floors[block], lowest[block, None], axis=1)
                a, r = np.nonzero((scores >= least.astype(exact)) & (scores <= anchors.ceilings[block, :1].astype(exact)))
                wanted = ((anchors.labels[first + a] == labels[r]) == same_label) & (anchors.ids[first + a] != ids[r])
                a, r = a[wanted], r[wanted]
                score = scores[a, r].astype(np.float64)
                slot = (score[:, None] <= anchors.ceilings[first + a]).sum(axis=1) - 1
                wanted = score >= floors[first + a, slot]
                if not wanted.any():
                    continue
                found = np.stack([(first + a) * n_slots + slot, score.astype(np.int64), ids[r]])[:, wanted]
                found = np.concatenate([held[first], found], axis=1)
                found = found[:, np.lexsort((found[2], -found[1], found[0]))]
                begins = np.flatnonzero(np.append(True, found[0, 1:] != found[0, :-1]))
                place = np.arange(found.shape[1]) - np.repeat(begins, np.diff(np.append(begins, found.shape[1])))
                last = found[:, place == k - 1]
                floors.reshape(-1)[last[0]] = last[1]
                held[first] = found[:, place < k]
    for found in held.values():
        at, slot = np.divmod(found[0], n_slots)
        columns = [pa.array(anchors.ids[at]), pa.array(slot.astype(np.int32)), pa.array(found[1]), pa.array(found[2])]
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "slot", "score", "vec_id"])


def _best(vectors: DataFrame, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = vectors.mapInArrow(partial(_best_of_task, anchors, same_label, k), _FOUND)
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def best_per_slot(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` in each slot of each anchor, of its label or of all others.

    ``anchors`` has the columns of ``vectors``, ``ceilings`` (upper limits of the
    slots, highest first) and ``floor``. The driver and the tasks hold
    ``_ANCHORS`` of them at a time, whatever their number.
    """
    passes = -(-anchors.count() // _ANCHORS)
    results = []
    for i in range(passes):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        if not len(some):
            continue
        vector, limits = (some[c].combine_chunks() for c in ("vector", "ceilings"))
        n_slots = int(limits.value_lengths().to_numpy().max())
        ceilings = np.array([x + [-np.inf] * (n_slots - len(x)) for x in limits.to_pylist()])
        floors = np.repeat(some["floor"].to_numpy()[:, None], n_slots, axis=1)
        width = int(vector.value_lengths().to_numpy().max())
        chunk = Anchors(some["vec_id"].to_numpy(), some["label"].to_numpy(), _matrix(vector, width), ceilings, floors)
        look = _best(vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(_FIRST_LOOK)) == 0), chunk, same_label, k)
        seen = look.where(F.col("place") == k).select("anchor_id", "slot", "score").toPandas()
        order = np.argsort(chunk.ids)
        floors[order[np.searchsorted(chunk.ids, seen["anchor_id"], sorter=order)], seen["slot"]] = seen["score"]
        results.append(written(_best(vectors, replace(chunk, floors=floors), same_label, k), "hard-negative-scores"))
    if not results:
        return vectors.sparkSession.createDataFrame([], _FOUND + ", place int")
    return reduce(DataFrame.unionByName, results)


def mine_negatives(
    rows: DataFrame, anchor_every: int = 50, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH
) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and positive, with their rank and both scores.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; for rows that take no
    part see ``whole_vectors``. Rows whose ``vec_id`` is divisible by
    ``anchor_every`` are anchors. A row is no partner of its own ``vec_id``; rows
    that repeat a ``vec_id`` count singly as partners and once as an anchor. A
    shorter vector counts as if it ended in zeros. A positive with a score below 0
    has no negatives, and an anchor alone in its label has no rows.
    """
    vectors = written(whole_vectors(rows), "hard-negative-vectors")
    anchors = written(vectors.where(F.col("vec_id") % anchor_every == 0).dropDuplicates(["vec_id"]), "hard-negative-anchors")
    everything = anchors.withColumns({"ceilings": F.array(F.lit(float("inf"))), "floor": F.lit(float("-inf"))})
    near = best_per_slot(vectors, everything, same_label=True, k=positives)
    windows = near.select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        (-F.floor(-low * F.col("score") / 100)).alias("least"),
        F.floor(high * F.col("score") / 100).alias("most"),
    ).where("least <= most")
    limits = windows.groupBy("anchor_id").agg(
        F.sort_array(F.collect_set(F.col("most").cast("double")), asc=False).alias("ceilings"), F.min("least").cast("double").alias("floor")
    )
    limits = written(limits, "hard-negative-limits")
    others = best_per_slot(vectors, anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]).drop("anchor_id"), same_label=False, k=negatives)
    # Best first; at most positives * negatives for an anchor.
    ranked = others.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "slot"))).alias("found"))
    slot = F.array_position("ceilings", F.col("most").cast("double")) - 1
    window = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("slot")), 1, negatives)
    chosen = windows.join(limits, "anchor_id").withColumn("slot", slot).join(ranked, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.filter(window, lambda x: -x["below"] >= F.col("least"))).alias("at", "negative")
    )
    return chosen.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.below")).alias("negative_score"),
    )
