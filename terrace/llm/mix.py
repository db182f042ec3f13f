"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. The whole part of target / size is
taken as certain copies of every document. For the rest, documents are ranked
by their random odds divided by their inclusion odds (Rosen's Pareto order
sampling), and the source's sample is the start of that order whose words meet
the remainder. Longer documents have lower inclusion odds for the extra copy,
so that one long text rarely decides how near a source comes to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.common import documents, group_key, n_words, text_key, written

#: No document is taken more often than this.
MAX_COPIES = 3
#: Ranks are whole numbers below 2**42; every pass of the search settles 14 bits.
_BITS, _STEP = 42, 14


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``source_size`` and ``target`` for each ``source_key`` of ``sizes`` (``source_key``, ``source``, ``size``).

    Sources in code point order, NULL last, take ``weights`` in turn and share
    the words of all sources. A target stops at ``MAX_COPIES`` times its
    source's size, and the others share what is over by weight. In the order of
    size to weight the stopped sources come first, which gives the level of
    the others directly. One row a source passes through one task here.
    """
    totals = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.get(F.lit([float(w) for w in weights]), turn)).withColumn(
        "most", F.lit(float(MAX_COPIES)) * F.col("source_size")
    )
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    everywhere = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = F.sum("source_size").over(everywhere) - F.coalesce(
        F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", words_left / weight_left)
        .withColumn("free", F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level")))
        .withColumn("level", F.first("free", ignorenulls=True).over(everywhere))
        .select(
            "source_key",
            "source_size",
            F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target"),
        )
    )


def _rank(uniform: Column, odds: Column) -> Column:
    """Random odds over inclusion odds, as a whole number that keeps the order."""
    ratio = uniform / (1 - uniform) / odds
    return F.least(ratio / (1 + ratio) * (1 << _BITS), F.lit((1 << _BITS) - 1)).cast("bigint")


def _cuts(ranked: DataFrame, needs: DataFrame, last: bool) -> DataFrame:
    """For each source the last rank at which its words stay within ``need``; if ``last``, come nearest to it.

    Sums over ever finer ranges of ranks find it, so a source's documents are
    never sorted in one task. Returns ``source_key``, ``cut`` and ``gap``, the
    words still missing at the cut (below 0 where it takes more). Sources
    without rows in ``ranked`` are left out.
    """
    state = needs.select("source_key", F.lit(0).cast("bigint").alias("prefix"), F.col("need").alias("gap"))
    upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket"))
    for shift in range(_BITS - _STEP, -1, -_STEP):
        sums = (
            ranked.join(state, "source_key")
            .where(F.shiftright("rank", shift + _STEP) == F.col("prefix"))
            .groupBy("source_key", F.shiftright("rank", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
            .withColumn("upto", upto)
        )
        bucket = F.struct("bucket", "upto", "words", "gap")
        crossing = F.min_by(bucket, F.when(F.col("upto") > F.col("gap"), F.col("bucket")))
        at = sums.groupBy("source_key").agg(F.coalesce(crossing, F.max_by(bucket, "bucket")).alias("at"))
        state = at.select("source_key", F.col("at.bucket").alias("prefix"), (F.col("at.gap") - F.col("at.upto") + F.col("at.words")).alias("gap"), "at.words")
        if shift:
            state = state.drop("words")
    over = F.col("words") - F.col("gap")
    takes = over <= (F.col("gap") if last else F.lit(0))
    return state.select(
        "source_key",
        (F.col("prefix") - F.when(takes, 0).otherwise(1)).alias("cut"),
        (F.col("gap") - F.when(takes, F.col("words")).otherwise(0)).alias("gap"),
    )


def _inclusion(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with what each source's ranking needs: whole copies, remainder, mean size and scale."""
    shares = sizes.join(
        sizes.groupBy("source_key").agg(F.avg("size").alias("mean")), "source_key"
    ).groupBy("source_key").agg(F.first("mean").alias("mean"), F.sum(F.col("size") * _favour("size", "mean")).alias("favoured"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        targets.join(shares, "source_key")
        .withColumn("copies", F.least(F.floor(copies), F.lit(MAX_COPIES)).cast("int"))
        .withColumn("rest", copies - F.col("copies"))
        .withColumn("scale", F.when(F.col("favoured") > 0, F.col("source_size") / F.col("favoured")).otherwise(1.0))
    )


def _favour(size: str, mean: str) -> Column:
    return F.col(mean) / (F.col(mean) + F.col(size) + 1e-9)


def with_rank(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (``source_key``, ``size``, ``luck``) with the columns of ``sources`` and ``rank``."""
    chance = F.least(F.greatest(F.col("rest") * F.col("scale") * _favour("size", "mean"), F.lit(1e-9)), F.lit(1 - 1e-9))
    return rows.join(sources, "source_key").withColumn("rank", _rank(F.col("luck"), chance / (1 - chance)))


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), fills: int = 2) -> DataFrame:
    """One row a source: targets, certain copies and the cuts of its sample.

    ``sizes`` has ``source_key``, ``source``, ``size`` and ``luck``. The first
    cut leaves a gap smaller than the document that would cross it. Each fill
    goes on down the order with the documents that can still narrow the gap.
    ``cuts`` holds (``fits``, ``cut``): sizes up to ``fits`` with ranks up to
    ``cut`` are in the sample.
    """
    sources = written(_inclusion(sizes, source_targets(sizes, weights)), "mix-sources")
    ranked = with_rank(sizes, sources).select("source_key", "size", "rank").where(F.col("size") > 0)
    plan = sources.withColumn("gap", F.col("rest") * F.col("source_size")).withColumn(
        "cuts", F.array().cast("array<struct<fits:double,cut:bigint>>")
    )
    for fill in range(1 + fills):
        # The first round admits every size. The last may go beyond the need by less than the gap.
        last = fill == fills
        fits = F.lit(float("inf")) if fill == 0 else F.col("gap") * (2 if last else 1)
        plan = plan.withColumn("fits", fits)
        left = (
            ranked.join(plan.select("source_key", "cuts", "fits"), "source_key")
            .where((F.col("size") <= F.col("fits")) & ~in_sample())
            .select("source_key", "size", "rank")
        )
        found = _cuts(left, plan.select("source_key", F.col("gap").alias("need")), last)
        plan = written(
            plan.withColumnRenamed("gap", "was")
            .join(found, "source_key", "left")
            .withColumn("gap", F.coalesce("gap", "was"))
            .withColumn("cuts", F.concat("cuts", F.array(F.struct("fits", F.coalesce("cut", F.lit(-1)).alias("cut")))))
            .drop("fits", "cut", "was"),
            "mix-cuts",
        )
    return plan


def in_sample() -> Column:
    """Whether a row with ``size``, ``rank`` and its source's ``cuts`` gets the extra copy."""
    return F.exists("cuts", lambda c: (F.col("size") <= c["fits"]) & (F.col("rank") <= c["cut"]))


def _luck(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document and the seed alone."""
    drawn = F.xxhash64(F.lit(seed), "doc_id", F.col("text_key"))
    return (F.shiftrightunsigned(drawn, 12) + 0.5) / float(1 << 52)


def mix_rows(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the sample needs of each document, and the document itself in ``document``."""
    row = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        docs["doc_id"].alias("doc_id"),
        docs["source"].alias("source"),
        group_key(docs["source"]).alias("source_key"),
        n_words(docs["text"]).alias("size"),
        text_key(docs["text"]).alias("text_key"),
    )
    return row.withColumn("luck", _luck(seed)).drop("text_key")


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``n_copies``, how often the mix takes each."""
    extra = ((F.col("copies") < MAX_COPIES) & (F.col("rest") > 0) & in_sample()).cast("int")
    return with_rank(rows, plan).withColumn("n_copies", F.col("copies") + extra)


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as often as they are taken.

    A rerun with the same seed takes the same documents. Repeated rows share
    their luck. Texts without a word, NULL ones too, add nothing to a source and
    stay only where its documents have a certain copy or rank before a cut.
    """
    rows = mix_rows(docs, seed)
    plan = plan_mix(written(rows.drop("document"), "mix-sizes"), weights)
    return mixed(rows, plan).select("document", F.explode(F.sequence(F.lit(1), "n_copies")).alias("copy")).where(
        F.col("n_copies") > 0
    ).select("document.*")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document, beside its source's size and target."""
    rows = written(mix_rows(documents(spark, data_dir)).drop("document"), "mix-sizes")
    return mixed(rows, plan_mix(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("n_copies") * F.col("size")).alias("taken")
    )
