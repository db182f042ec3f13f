"""Near-duplicate texts by weighted MinHash.

A text is the set of its runs of five words. A run weighs its count times its
inverse document frequency, counted over all texts. Improved consistent weighted sampling (Ioffe, 2010)
draws samples on which two texts agree with a probability equal to their
weighted Jaccard similarity. Texts that agree on all samples of a band are
candidates, the exact weighted similarity decides, and connected texts form a
class.

Equal texts are one node from the start and are never compared. Texts that share
bands, directly or through others, form a group. A group that fits one task is
compared there as a whole, so each of its texts travels once, however many
candidates it has.

In larger groups the bands are compared one by one. All texts of a band first
meet a few leaders, through which most of them connect. Then each text outside
the band's largest class is compared with all texts of the band that are in
another class. So only pairs that are already connected are left out, and the
classes are those of a comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.bytetext import mixed_bits, shingles, slices
from terrace.llm.common import documents, text_key, written

WORDS = 5
SIMILARITY = 0.8
BANDS, PER_BAND = 16, 4
LEADERS = 4
#: Texts, and bytes of text, of a group that one task compares as a whole.
GROUP_TEXTS, GROUP_BYTES = 2000, 16 << 20
#: Texts on either side of a block of pairs, and runs that it is compared by at a time.
_BLOCK, _RUNS = 500, 1024
#: Runs are hashed to so many cells; those of a cell share their document frequency. A task reports a block of cells in one row.
FREQUENCY_CELLS, _CELL_BLOCK = 1 << 22, 1 << 14
#: Steps between the weight of a run in a single text, 2, and that of a run in all texts, 1.
STEPS = 63
_CELLS = 1 << 14
#: Bits of the map that says which texts may have to be compared: 16 MB for any number of texts.
_PLACES = 1 << 27
_U = np.uint64


def _batches(groups: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    for batch in groups:
        for first, data, offsets in slices(batch.column("text")):
            yield batch, first, data, offsets


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task have a run in each cell, by block of cells."""
    texts = np.zeros(FREQUENCY_CELLS, np.uint32)
    for _, _, data, offsets in _batches(batches):
        cells, n = np.unique(shingles(data, offsets, WORDS)[1] % _U(FREQUENCY_CELLS), return_counts=True)
        texts[cells] += n.astype(np.uint32)
    blocks = texts.reshape(-1, _CELL_BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    # Most counts are small, so a block takes the narrowest numbers that hold its own.
    packed = [blocks[i].astype(np.min_scalar_type(blocks[i].max())).tobytes() for i in used]
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed, pa.binary())], ["block", "texts"])


def _cell_steps(total: int, counted: pa.Table) -> pa.Table:
    """The steps of a block of cells from its counts in all tasks: 0 for a single text, ``STEPS`` for all ``total``.

    Most runs are in one text. So what the median cell has beyond one text comes
    from runs that share it by chance, and is taken off every cell.
    """
    texts = np.zeros(_CELL_BLOCK)
    for packed in counted["texts"]:
        texts += np.frombuffer(packed.as_buffer(), f"u{len(packed.as_buffer()) // _CELL_BLOCK}")
    texts -= max(np.median(texts) - 1, 0)
    share = np.log(np.clip(texts, 1, total)) / np.log(max(total, 2))
    steps = np.rint(STEPS * share).astype(np.uint8)
    return pa.table({"block": counted["block"][:1], "steps": pa.array([steps.tobytes()], pa.binary())})


def run_weights(texts: DataFrame) -> np.ndarray:
    """For each cell of runs, by how many of ``STEPS`` its document frequency lowers their weight.

    The inverse document frequency of a run in ``n`` of ``N`` texts is
    ``2 - log(n) / log(N)``. All runs of all texts are counted. As in Spark's
    ``HashingTF``, terms are hashed to a fixed number of cells, so the table
    has 4 MB for any number of texts. With many texts all cells fill up; what
    they hold by chance doesn't count, so rare runs keep their full weight.
    """
    total = texts.count()
    counts = texts.select("text").mapInArrow(_cell_counts, "block bigint, texts binary")
    blocks = counts.groupBy("block").applyInArrow(lambda counted: _cell_steps(total, counted), "block bigint, steps binary")
    steps = np.zeros((FREQUENCY_CELLS // _CELL_BLOCK, _CELL_BLOCK), np.uint8)
    for block, found in blocks.toLocalIterator():
        steps[block] = np.frombuffer(found, np.uint8)
    return steps.ravel()


def weights_of(runs: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return (2 - steps[runs % _U(FREQUENCY_CELLS)] / STEPS) * counts


class WeightedSampler:
    """Consistent weighted samples from tables of random variates.

    A run and a sample number pick one cell of each table. A sample is the run
    with the least value of ``a`` in Ioffe's notation and its step ``t``.
    """

    def __init__(self, samples: int = BANDS * PER_BAND, seed: int = 1):
        bits = mixed_bits(np.arange(5 * _CELLS, dtype=_U) + _U(seed << 32))
        u = ((bits >> _U(11)) + 0.5) / float(1 << 53)
        u = u.reshape(5, _CELLS)
        self.r, self.c, self.b = -np.log(u[0] * u[1]), -np.log(u[2] * u[3]), u[4]
        self.factors = mixed_bits(np.arange(samples, dtype=_U) + _U(77)) | _U(1)
        #: What a run that stands once in a text draws, by its steps and cell.
        self.once = np.stack([self._draw(np.arange(_CELLS), 2 - k / STEPS) for k in range(STEPS + 1)]).ravel()

    def _draw(self, cell: np.ndarray, weight: np.ndarray | float) -> np.ndarray:
        """The values of ``a`` in the upper half of a number and the mixed steps ``t`` in the lower half."""
        r, b = self.r[cell], self.b[cell]
        step = np.floor(np.log(weight) / r + b)
        a = self.c[cell] * np.exp(-r * (step - b) - r)
        mixed = step.astype(np.int64).astype(_U) * _U(0x9E3779B1) & _U(0xFFFFFFFF)
        return a.astype(np.float32).view(np.uint32).astype(_U) << _U(32) | mixed

    def samples(self, runs: np.ndarray, counts: np.ndarray, steps: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """For each text, which begins at one of ``firsts``, the identity of every sample."""
        out = np.empty((len(firsts), len(self.factors)), np.uint32)
        name = mixed_bits(runs) >> _U(32)
        row = steps[runs % _U(FREQUENCY_CELLS)].astype(np.int64) * _CELLS
        more = np.flatnonzero(counts > 1)
        weights = weights_of(runs[more], counts[more], steps)
        for k, factor in enumerate(self.factors):
            cell = ((runs * factor) >> _U(50)).astype(np.int64)
            drawn = self.once[row + cell]
            if len(more):
                drawn[more] = self._draw(cell[more], weights)
            out[:, k] = np.minimum.reduceat(drawn ^ name, firsts) & _U(0xFFFFFFFF)
        return out


def _signatures(steps: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes and band keys of each text that has a word."""
    sampler = WeightedSampler()
    powers = mixed_bits(np.arange(PER_BAND, dtype=_U) + _U(5)) | _U(1)
    for batch, first, data, offsets in _batches(batches):
        rows, runs, counts = shingles(data, offsets, WORDS)
        if not len(rows):
            continue
        firsts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        drawn = sampler.samples(runs, counts, steps, firsts).astype(_U)
        bands = (drawn.reshape(-1, BANDS, PER_BAND) * powers).sum(axis=2, dtype=_U) + np.arange(BANDS, dtype=_U)
        keys = pa.FixedSizeListArray.from_arrays(pa.array(mixed_bits(bands).view(np.int64).ravel()), BANDS)
        nodes = batch.column("node").take(pa.array(first + rows[firsts]))
        size = pa.array(np.diff(offsets)[rows[firsts]])
        yield pa.RecordBatch.from_arrays([nodes, size, keys.cast(pa.list_(pa.int64()))], ["node", "bytes", "bands"])


def _similarities(steps: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The exact weighted Jaccard similarity of ``text`` and ``other`` in each row."""

    def weighed(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, data, offsets in slices(column):
            rows, runs, counts = shingles(data, offsets, WORDS)
            weights = weights_of(runs, counts, steps)
            ends = np.searchsorted(rows, np.arange(len(offsets)))
            for i, j in zip(ends[:-1], ends[1:]):
                yield runs[i:j], weights[i:j]

    for batch in batches:
        found = []
        for (a, wa), (b, wb) in zip(weighed(batch.column("text")), weighed(batch.column("other"))):
            _, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            shared = np.minimum(wa[at], wb[bt]).sum()
            found.append(shared / max(wa.sum() + wb.sum() - shared, 1e-9))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def _verified(pairs: DataFrame, texts: DataFrame, steps: np.ndarray) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their similarity; ``texts`` has one row a node."""
    joined = pairs.join(texts.select(F.col("node").alias("a"), "text"), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b"
    )
    return written(joined.mapInArrow(partial(_similarities, steps), "a binary, b binary, similarity double"), "duplicate-pairs")


def components(links: DataFrame) -> DataFrame:
    """The least node (``root``) of each connected component, for every ``node`` in ``links`` (``a``, ``b``).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every node hangs on its root. Only grouped minima and joins are used, and
    each round is written to the shared folder.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    edges, before = written(edges, "duplicate-edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
        # Large star: neighbours above a node move to the least node that it knows.
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        # Small star: the node and its lower neighbours move to the least of them.
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(lowest, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root")
        )
        edges = written(small.where("node > root").distinct(), "duplicate-edges")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state


def shared_bands(bands: DataFrame) -> DataFrame:
    """The rows of ``bands`` (``node``, ``bytes``, ``band``) whose band has ``n`` texts, more than one; ``first`` is the least."""
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1")
    return written(bands.join(sizes, "band"), "duplicate-bands")


def candidate_groups(shared: DataFrame) -> DataFrame:
    """The ``group`` of each ``node`` in the result of ``shared_bands``, and whether it is compared ``whole``."""
    roots = components(shared.select(F.col("node").alias("a"), F.col("first").alias("b")))
    nodes = shared.select("node", "bytes").distinct().join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    fits = (F.count(F.lit(1)) <= GROUP_TEXTS) & (F.sum("bytes") <= GROUP_BYTES)
    return written(nodes.join(nodes.groupBy("group").agg(fits.alias("whole")), "group").select("node", "group", "whole"), "duplicate-groups")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts to compare first, from the result of ``shared_bands``.

    Up to ``LEADERS`` + 1 texts in a band are all compared with each other. In
    larger bands every text meets ``LEADERS`` to twice as many texts: those
    with the most company over all bands, from which most copies were made, and
    others by a fixed order of all texts. Bands with the same texts so have the
    same leaders, and a text meets them once and not once a band.
    """
    known = shared.join(shared.groupBy("node").agg(F.sum("n").alias("company")), "node")
    leaders = None
    for order in (F.desc("company"), F.xxhash64("node")):
        nth = F.row_number().over(Window.partitionBy("band").orderBy(order, "node"))
        first = known.withColumn("nth", nth).where(F.col("nth") <= LEADERS).select("band", F.col("node").alias("leader"))
        leaders = first if leaders is None else leaders.unionByName(first).distinct()
    return (
        shared.join(leaders, "band").where("node != leader")
        .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()
    )


def _linked(steps: np.ndarray, block: pa.Table) -> pa.Table:
    """``node`` and ``root`` of the texts of ``block`` that are similar to others, after a comparison of all its pairs.

    The k-th copy of a run in a text is a column of a matrix with a row for each
    text, so the product of the matrix with itself has what each pair shares.
    """
    found = []
    for first, data, offsets in slices(block["text"].combine_chunks()):
        rows, runs, counts = shingles(data, offsets, WORDS)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        weights = weights_of(runs, np.ones(len(runs)), steps)
        found.append((np.repeat(rows, counts) + first, np.repeat(runs, counts) | nth.astype(_U) << _U(44), np.repeat(weights, counts)))
    rows, runs, weights = map(np.concatenate, zip(*found))
    n = len(block)
    total, shared = np.bincount(rows, weights, n), np.zeros((n, n))
    _, column, texts = np.unique(runs, return_inverse=True, return_counts=True)
    # Runs of a single text are shared with none.
    order = np.argsort(column, kind="stable")
    order = order[texts[column[order]] > 1]
    column = np.cumsum(np.append(0, np.diff(column[order]) > 0)) if len(order) else order
    for start in range(0, int(column.max(initial=-1)) + 1, _RUNS):
        i, j = np.searchsorted(column, (start, start + _RUNS))
        held, weighed = np.zeros((n, _RUNS)), np.zeros((n, _RUNS))
        held[rows[order[i:j]], column[i:j] - start] = 1
        weighed[rows[order[i:j]], column[i:j] - start] = weights[order[i:j]]
        shared += weighed @ held.T
    near = shared / np.maximum(total[:, None] + total - shared, 1e-9) >= SIMILARITY
    np.fill_diagonal(near, True)
    least = np.full(n, -1)
    for i in range(n):
        if least[i] < 0:
            reached, before = near[i], 0
            while reached.sum() > before:
                before, reached = reached.sum(), near[reached].any(axis=0)
            least[reached] = i
    more = np.flatnonzero(least != np.arange(n))
    nodes = block["node"].combine_chunks()
    return pa.table({"node": nodes.take(pa.array(more)), "root": nodes.take(pa.array(least[more]))})


def open_links(shared: DataFrame, roots: DataFrame, texts: DataFrame, steps: np.ndarray) -> DataFrame:
    """Links (``node``, ``root``) between texts that share a band, but are in different classes of ``roots``.

    One text of each such pair is outside the band's largest class, so those
    outside are compared with the whole band. A band is dealt in blocks of
    texts: a large one is the work of many tasks, and no pair is a row.
    """
    placed = shared.where(F.col("n") > LEADERS + 1).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("size"))
    largest = classes.groupBy("band").agg(
        F.max(F.struct("size", "root")).getField("root").alias("largest"), (F.sum("size") - F.max("size")).alias("outside")
    )
    placed = placed.join(largest.where("outside > 0"), "band")

    def dealt(rows: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        blocks, others = F.ceil(F.col(n_own) / _BLOCK), F.ceil(F.col(n_other) / _BLOCK)
        every = F.explode(F.sequence(F.lit(0).cast("long"), others - 1))
        return rows.select("band", "node", F.pmod(F.xxhash64("node"), blocks).alias(own), every.alias(other))

    outside = dealt(placed.where("root != largest"), "x", "outside", "y", "n")
    # Once written, their size is known; if they are few, Spark sends them to the texts and not the texts to them.
    members = written(outside.unionByName(dealt(placed, "y", "n", "x", "outside")).distinct(), "duplicate-members")
    blocks = members.join(texts, "node").groupBy("band", "x", "y")
    return written(blocks.applyInArrow(lambda block: _linked(steps, block), "node binary, root binary"), "duplicate-links")


def may_be_in(nodes: DataFrame, node: Column) -> Column:
    """True where ``node`` is one of ``nodes``, and by chance for a few others.

    Spark reduces ``nodes`` to a bitmap of fixed size. With very many nodes it
    is full and lets every text pass, so an exact join has to follow.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(_PLACES)) + 1
    parts = nodes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bitmap = np.zeros((_PLACES >> 15, 1 << 12), np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.ravel()

    @F.pandas_udf("boolean")
    def is_set(place: pd.Series) -> pd.Series:
        at = place.to_numpy()
        return pd.Series((bitmap[at >> 3] >> (at & 7) & 1).astype(bool))

    return is_set(F.pmod(F.xxhash64(node), F.lit(_PLACES)))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every text with a near duplicate that isn't its root; ``node`` is ``text_key(text)``."""
    texts = docs.select(text_key(docs["text"]).alias("node"), docs["text"].alias("text")).where("text is not null")
    steps = run_weights(texts)
    signed = texts.mapInArrow(partial(_signatures, steps), "node binary, bytes bigint, bands array<bigint>")
    signed = written(signed.dropDuplicates(["node"]), "duplicate-signatures")
    shared = shared_bands(signed.select("node", "bytes", F.explode("bands").alias("band")))
    groups = candidate_groups(shared)
    # Only texts that may be needed are shuffled.
    likely = texts.where(may_be_in(groups, texts["node"]))
    candidates = written(likely.join(groups, "node").dropDuplicates(["node"]), "duplicate-texts")
    whole = candidates.where("whole").groupBy("group").applyInArrow(lambda group: _linked(steps, group), "node binary, root binary")
    classes = written(whole, "duplicate-classes")
    wide = candidates.where("not whole").select("node", "text")
    if wide.isEmpty():
        return classes
    shared = shared.join(groups.where("not whole"), "node", "left_semi")
    pairs = written(candidate_pairs(shared), "duplicate-candidates")
    roots = components(_verified(pairs, wide, steps).where(F.col("similarity") >= SIMILARITY))
    more = open_links(shared, roots, wide, steps)
    return classes.unionByName(components(roots.unionByName(more).select(F.col("node").alias("a"), F.col("root").alias("b"))))


def with_classes(docs: DataFrame) -> DataFrame:
    """``document``, its text's ``node`` and the ``root`` of its class.

    NULL texts have neither and are alone. Equal texts, empty ones too, share a
    class. A text with fewer than five words counts as one run.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), text_key(docs["text"]).alias("node"))
    return rows.join(duplicate_classes(docs), "node", "left").withColumn("root", F.coalesce("root", "node"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class: that with the least ``doc_id``, NULL last; all rows without a text.

    What stays is decided on ``doc_id`` and text keys. Documents that share their
    class with no other pass as they are read; only the rest are shuffled.
    """
    node = text_key(docs["text"])
    keys = written(docs.select("doc_id", node.alias("node")).where("node is not null"), "duplicate-rows")
    rows = keys.join(duplicate_classes(docs), "node", "left").withColumn("root", F.coalesce("root", "node"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node")
    classes = rows.groupBy("root").agg(F.min(order).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stays = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("node") == F.col("kept.node"))
    shared = written(rows.join(classes, "root").select("doc_id", "node", stays.alias("stays")), "duplicate-decisions")
    in_company = F.coalesce(may_be_in(shared, node), F.lit(False)) & node.isNotNull()
    open_rows = docs.where(in_company).select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["doc_id"], node.alias("node"))
    gone = shared.where("not stays")
    same = open_rows["doc_id"].eqNullSafe(gone["doc_id"]) & (open_rows["node"] == gone["node"])
    first = open_rows.join(gone, same, "left_anti").dropDuplicates(["node", "doc_id"])
    return docs.where(~in_company).unionByName(first.select("document.*"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, class size and whether it stays for every document; a class is named by its least ``doc_id``."""
    rows = written(with_classes(documents(spark, data_dir)).select("document.doc_id", "root"), "duplicate-rows")
    classes = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n_documents"))
    return rows.join(classes, "root", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_documents", F.lit(1)).cast("long").alias("n_documents"),
        F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"),
    )
