"""What each of several filters removes, in every order that they can be applied in.

After some filters have run, what is left depends on the set of those filters
alone. These sets are the states of a lattice; to apply one more filter is an
edge, and an order is a path from the empty set to the full one. A document is
known by the set of filters that it fails, so a part of the corpus comes down to
at most one count for each set, from which the removals of every edge follow.

Going forward, the orders that reach each state are counted; going backward,
those that lead on from it. Their product says how many orders use an edge, which
weighs its removals for the Shapley sum. The steps of an order are read from the
edges on its path.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.common import WHITE_SPACE, documents, text_key, written
from terrace.sources.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 3
COUNTS = ("documents", "good", "toxic")
#: The filters of ``text_failures`` in the order of their bits, and last the filter of copies.
FILTERS = "ABCDE"


def text_failures(text: Column) -> list[Column]:
    """Whether a text has few words, few distinct words, many capitals, or a symbol; NULL is an empty text.

    Words are told apart by case. A text without words fails only the first.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")
    n_words = F.size(words)
    return [
        n_words < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PCT * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PCT * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_sets(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts of all, good and toxic documents for each ``part`` and set of failed filters.

    The set is a number with one bit for each filter. Of the documents with one
    text, all but that with the least ``doc_id`` fail the last filter; rows that
    repeat a ``doc_id`` are copies too, and a NULL ``doc_id`` counts as the
    greatest. A document without a label is neither good nor toxic; with several
    labels, one that says so is enough.
    """
    bits = text_failures(docs["text"])
    failed = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(bits)), F.lit(0))
    rated = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good"), (F.max("toxic") == 1).alias("is_toxic"))
    facts = docs.select(
        "doc_id", F.coalesce(docs[part], F.lit("")).alias("part"), text_key(F.coalesce("text", F.lit(""))).alias("key"), failed.alias("failed")
    )
    facts = facts.join(rated, "doc_id", "left").select(
        "doc_id", "part", "key", "failed", *[F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in ("is_good", "is_toxic")]
    )
    facts = written(facts, "filter-failures")
    # Equal texts fail the same other filters, so it is enough to count all rows as copies and take the originals back.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "is_good", "is_toxic")
    originals = facts.groupBy("key").agg(F.min(order).alias("first")).select("first.*")
    copy = 1 << len(bits)

    def counted(rows: DataFrame, sign: int, failed: Column) -> DataFrame:
        sums = [F.count(F.lit(1)), F.sum("is_good"), F.sum("is_toxic")]
        return rows.groupBy("part", failed.alias("failed")).agg(*[(sign * s).alias(c) for s, c in zip(sums, COUNTS)])

    moved = counted(originals, 1, F.col("failed")).unionByName(counted(originals, -1, F.col("failed") + copy))
    every = counted(facts, 1, F.col("failed") + copy).unionByName(moved)
    return every.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])


def lattice_edges(n: int) -> dict[tuple[int, int], int]:
    """The orders that use each edge; an edge is the set of filters run before and the bit of its own."""
    full = (1 << n) - 1
    bits = [1 << i for i in range(n)]
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state - bit] for bit in bits if state & bit)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state + bit] for bit in bits if not state & bit)
    return {(state, bit): reaching[state] * leaving[state + bit] for state in reaching for bit in bits if not state & bit}


def order_steps(filters: str) -> list[tuple[str, int, int, int]]:
    """Name, step and edge of every step of every order."""
    steps = []
    for order in permutations(range(len(filters))):
        before, name = 0, "".join(filters[i] for i in order)
        for step, i in enumerate(order, 1):
            steps.append((name, step, before, 1 << i))
            before |= 1 << i
    return steps


def audit(sets: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of ``filters`` and step, from the result of ``failure_sets``.

    Rows of zeros are there too; an empty table has no parts and gives no rows.
    The work grows with the parts, not with their documents. It grows with the
    factorial of the number of filters, so this is for a handful of them.
    """
    spark = sets.sparkSession
    # Edges and steps are few for any data: n times 2**(n - 1), and n times n!.
    edges = spark.createDataFrame([(*edge, orders) for edge, orders in lattice_edges(len(filters)).items()], "before int, bit int, orders long")
    steps = spark.createDataFrame(order_steps(filters), "filter_order string, step int, before int, bit int")
    failed, bit = F.col("failed"), F.col("bit")
    fails, earlier = failed.bitwiseAND(bit) > 0, failed.bitwiseAND(F.col("before")) > 0

    def total(count: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(count)).otherwise(0))

    states = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))).alias("before"))
    removals = states.join(F.broadcast(edges), "before").groupBy("part", "before", "bit", "orders").agg(
        total("documents", ~fails & ~earlier).alias("kept"),
        total("documents", fails & ~earlier).alias("removed"),
        total("documents", fails & earlier).alias("redundant"),
        total("documents", failed == bit).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"),
        total("toxic", fails & ~earlier).alias("toxic_lost"),
    )
    shapley = removals.groupBy("part", "bit").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    return removals.join(F.broadcast(steps), ["before", "bit"]).join(shapley, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all 120 orders."""
    sets = failure_sets(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return audit(written(sets, "filter-failure-sets"))
