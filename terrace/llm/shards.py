"""Shards of near equal bytes by a k-d tree over measures of the text.

The tree's dimensions are how long a text is, how much of it is written in
letters beyond ASCII, and how densely it is spaced. So a shard holds texts of
similar length and script. All depend on the text alone, and equal texts always
share a shard. Each node is split at the median, weighted by bytes, of its widest
dimension, until its leaves have the wanted size. A median is found by three
grouped sums over ever finer buckets, so no task ever holds a node's rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.common import documents, written

DIMENSIONS = ("length", "script", "spacing")
#: Bytes of text that a shard should have.
TARGET_BYTES = 256 << 20
#: Coordinates have 33 bits; every pass of a median search settles 11 of them.
#: The first 11 are the measure, the others a checksum that parts equal measures.
_BITS, _STEP = 33, 11
_TIES = _BITS - _STEP


@dataclass(frozen=True)
class ShardTree:
    """Inner nodes in the order they were split: dimension, threshold and the two children.

    A child of 0 or more is a node, -1 - n is shard n.
    """

    nodes: tuple[tuple[int, int, int, int], ...]
    levels: int

    def shard(self, place: list[Column]) -> Column:
        """The shard of a text with the coordinates ``place``."""
        return (-1 - _walk(self.nodes, self.levels, place)).cast("int")


def _numbers(values: Iterable[float], kind: str = "bigint") -> Column:
    """An array constant; as one string it is cheap to plan, however many nodes there are."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _walk(nodes, levels: int, place: list[Column]) -> Column:
    """The child that a point at ``place`` reaches after ``levels`` steps from the root."""
    if not nodes or not levels:
        return F.lit(0 if nodes else -1).cast("bigint")
    dims, cuts, low, high = (_numbers(x) for x in zip(*nodes))

    def child(at: Column, point: Column) -> Column:
        node = at.cast("int")
        below = F.get(point, F.get(dims, node).cast("int")) <= F.get(cuts, node)
        return F.when(at < 0, at).when(below, F.get(low, node)).otherwise(F.get(high, node))

    def descend(point: Column) -> Column:
        return F.aggregate(F.array_repeat(F.lit(0), levels), F.lit(0).cast("bigint"), lambda at, _: child(at, point))

    # The point is bound once, not computed anew in every step.
    return F.get(F.transform(F.array(F.array(*place)), descend), F.lit(0))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and its end mark; 1 for NULL."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def coordinates(text: Column) -> list[Column]:
    """The place of a text: three measures between 0 and 1 in 11 bits each, with its checksum behind them."""
    text = F.coalesce(text, F.lit(""))
    size = F.octet_length(text)
    measures = [
        F.log2(size + 1) / 32,
        1 - F.char_length(text) / F.greatest(size, F.lit(1)),
        1 - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) / F.greatest(size, F.lit(1)),
    ]
    ties = F.shiftright(text_checksum(text), 32 - _TIES)
    steps = [F.when(size == 0, 0).otherwise(F.floor(m * ((1 << _STEP) - 1))).cast("bigint") for m in measures]
    return [(F.shiftleft(step, _TIES) + ties).alias(d) for step, d in zip(steps, DIMENSIONS)]


def _spread(dimension: str) -> Column:
    """Standard deviation of a measure over the bytes of a group, so that a few odd texts don't widen it."""
    value, size = F.shiftright(dimension, _TIES).cast("double"), F.col("size")
    mean = F.sum(value * size) / F.sum(size)
    return F.sqrt(F.greatest(F.sum(value * value * size) / F.sum(size) - mean * mean, F.lit(0.0)))


def plan_shards(points: DataFrame, n_shards: int | None = None, target_bytes: int = TARGET_BYTES) -> ShardTree:
    """The tree that deals ``points`` (``size`` and ``DIMENSIONS``) to ``n_shards`` shards, or to shards of ``target_bytes``.

    The driver sees two rows for each node. A node with one distinct text, or
    none, can't be split: its rows go to one side and the other stays empty.
    """
    whole = points.agg(F.sum("size").alias("bytes"), *[_spread(d).alias(d) for d in DIMENSIONS]).first()
    if n_shards is None:
        n_shards = max(1, round((whole.bytes or 0) / target_bytes))
    widths = [whole[d] or 1.0 for d in DIMENSIONS]
    nodes: list[list[int]] = []
    open_nodes, next_shard, levels = [(None, 0, n_shards)], 0, 0  # parent, side, leaves below
    while open_nodes:
        splits = []
        for parent, side, leaves in open_nodes:
            if leaves == 1:
                child, next_shard = -1 - next_shard, next_shard + 1
            else:
                child = len(nodes)
                nodes.append([0, 0, 0, 0])
                splits.append((child, leaves))
            if parent is not None:
                nodes[parent][2 + side] = child
        if not splits:
            break
        levels += 1
        found = _medians(points, nodes, dict(splits), levels - 1, widths)
        for node, _ in splits:
            nodes[node][:2] = found.get(node, (0, 0))
        open_nodes = [x for node, leaves in splits for x in ((node, 0, leaves // 2), (node, 1, leaves - leaves // 2))]
    return ShardTree(tuple(map(tuple, nodes)), levels)


def _medians(points: DataFrame, nodes: list[list[int]], leaves: dict[int, int], levels: int, widths: list[float]) -> dict[int, tuple[int, int]]:
    """Dimension and threshold for each node in ``leaves``; ``widths`` are those of all texts, which put the measures on one scale."""
    at = _walk(nodes, levels, [F.col(d) for d in DIMENSIONS])
    placed = points.withColumn("node", at.cast("int")).where(F.col("node") >= 0)
    facts = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *[_spread(d).alias(d) for d in DIMENSIONS]).collect()
    size = max(leaves) + 1
    dims, prefix, wanted = [0] * size, [0] * size, [0.0] * size
    for f in facts:
        dims[f.node] = max(range(len(DIMENSIONS)), key=lambda i: f[DIMENSIONS[i]] / widths[i])
        wanted[f.node] = f.bytes * (leaves[f.node] // 2) / leaves[f.node]
    value = F.get(F.array(*DIMENSIONS), F.get(_numbers(dims, "int"), F.col("node")))
    cuts: dict[int, int] = {}
    for shift in range(_BITS - _STEP, -1, -_STEP):
        bucket = F.shiftright("value", shift)
        inside = F.shiftright("value", shift + _STEP) == F.get(_numbers(prefix), F.col("node"))
        sums = placed.withColumn("value", value).where(inside).groupBy("node", bucket.alias("bucket")).agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bucket"))
        need = F.get(_numbers(wanted, "double"), F.col("node"))
        crossing = (
            sums.withColumn("upto", upto)
            .where(F.col("upto") >= need)
            .groupBy("node")
            .agg(F.min_by(F.struct("bucket", "bytes", "upto"), "bucket").alias("at"))
        )
        for node, at in crossing.collect():
            before = at.upto - at.bytes
            if shift:
                prefix[node], wanted[node] = at.bucket, wanted[node] - before
            else:  # the value that crosses the median goes to the side that it fits better
                over = at.upto - wanted[node] <= wanted[node] - before
                cuts[node] = at.bucket if over else at.bucket - 1
    return {f.node: (dims[f.node], cuts[f.node]) for f in facts}


def numbered(rows: DataFrame, group: str, per_task: int = 50_000) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 in each ``group``.

    Rows are numbered in parts of about ``per_task``; a part starts where the
    counts of those before it end. ``rows`` must give the same on every read.
    """
    parts = 1 + rows.count() // per_task
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "checksum"), F.lit(parts)))
    upto = F.sum("n").over(Window.partitionBy(group).orderBy("part"))
    starts = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n")).select(group, "part", (upto - F.col("n")).alias("start"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy("doc_id", "checksum", "size"))
    return rows.withColumn("within", within).join(starts, [group, "part"]).withColumn("slot", F.col("start") + F.col("within") - 1)


def sharded(docs: DataFrame, n_shards: int | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced.

    There are ``n_shards`` shards, or as many as make about ``target_bytes``
    each. NULL and empty texts have one byte and share a shard. An empty table
    stays empty. A text whose copies exceed a shard's share makes its shard larger.
    """
    text = docs["text"]
    points = written(docs.select(text_size(text).alias("size"), *coordinates(text)), "shard-sizes")
    return docs.withColumn("shard", plan_shards(points, n_shards, target_bytes).shard(coordinates(text)))


def shard_documents_job(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document; the shards' bytes are near equal."""
    text = F.col("text")
    rows = documents(spark, data_dir).select("doc_id", text_size(text).alias("size"), text_checksum(text).alias("checksum"), *coordinates(text))
    rows = written(rows, "shard-rows")
    tree = plan_shards(rows, n_shards)
    placed = rows.withColumn("shard", tree.shard([F.col(d) for d in DIMENSIONS])).drop(*DIMENSIONS)
    return numbered(placed, "shard").select(
        "doc_id",
        "size",
        F.col("checksum").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
