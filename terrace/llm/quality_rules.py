"""Quality rules combined by weak supervision.

Each rule looks at a few counts of a text and votes good, votes poor or
abstains. Expectation-maximisation over the counts of all vote patterns
estimates how each vote depends on the unseen quality, without labels. A text
is kept by its posterior probability of being good, so one odd figure does not
reject a text that all other rules find good.

The counts are built-in SQL functions over the whole text. The estimation sees
one row for each vote pattern, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.common import WHITE_SPACE, documents, written

WINDOW = 8
MIN_WORDS = 20
#: Counts that the rules and the fixed floor use.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts")


@dataclass(frozen=True)
class Rule:
    """Votes poor where ``share`` is above ``poor``; votes good where it is at most ``good``, else abstains.

    A rule that knows one fault has no ``good``: the fault's absence says
    little about quality, so it abstains then.
    """

    name: str
    share: str
    poor: float
    good: float = -1

    def vote(self) -> Column:
        share = F.expr(self.share)
        return F.when(share > self.poor, "-").when(share <= self.good, "+").otherwise("0")


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.1),
    Rule("repeated words", "n_repeat_words / n_words", 0.2),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.3),
    Rule("capitals", "n_capitals / word_chars", 0.3),
    Rule("exclamations", "n_shouts / n_words", 0.2),
    Rule("word length", "abs(word_chars / n_words - 6)", 4, good=2),
)


def _words(text: Column) -> Column:
    for other in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _after_first(items: Column) -> Column:
    return F.slice(items, 2, 1 << 30)


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of neighbours ``step`` apart, which doubles the words that each stands for."""
    pairs = F.zip_with(hashes, F.slice(hashes, step + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, 1, F.greatest(F.size(hashes) - step, F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows of 8 that occur twice or more; ``windows`` holds a hash for each start."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = _once(placed, lambda p: F.zip_with(p, _after_first(p), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))
    steps = _once(starts, lambda s: F.zip_with(s, _after_first(s), lambda a, b: F.coalesce(b - a, F.lit(WINDOW))))
    covered = F.aggregate(steps, F.lit(0), lambda total, n: total + F.least(n, F.lit(WINDOW)))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` in ``document`` with the ``COUNTS`` of the whole text; all are 0 for NULL."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.coalesce(docs[text], F.lit("")).alias("text"))
    with_words = rows.withColumn("words", _words(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    )
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    hashed = with_words.withColumn("windows", hashes)
    for step in (1, 2, 4):
        hashed = hashed.withColumn("windows", _joined(F.col("windows"), step))
    length = F.char_length("text")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": length - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": length - F.char_length(F.regexp_replace("text", "[A-Z]+", "")),
        "n_shouts": length - F.char_length(F.replace("text", F.lit("!"), F.lit(""))),
    }
    return hashed.select("document", *[c.cast("long").alias(name) for name, c in counts.items()])


def base_failed() -> Column:
    """The fixed floor: too few words, or more than 30% of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def votes(rules: Sequence[Rule] = RULES) -> Column:
    """The votes of all rules as a string of ``+``, ``-`` and ``0``; texts without a word get only 0."""
    return F.when(F.col("n_words") > 0, F.concat(*[r.vote() for r in rules])).otherwise("0" * len(rules))


@dataclass(frozen=True)
class VoteModel:
    """Log odds of being good: before any vote, and what each vote of each rule adds."""

    prior: float
    weights: tuple[dict[str, float], ...]

    def probability(self, pattern: Column) -> Column:
        odds = F.lit(self.prior)
        for i, weights in enumerate(self.weights):
            vote = F.substring(pattern, i + 1, 1)
            odds = odds + F.when(vote == "+", weights["+"]).when(vote == "-", weights["-"]).otherwise(weights["0"])
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: dict[str, int], n_rules: int, rounds: int = 30) -> VoteModel:
    """Estimate by expectation-maximisation how good and poor texts vote.

    ``patterns`` counts the texts of each vote pattern. At the start a vote for
    poor is right with odds of 20 to 1, one for good with 2 to 1. A vote that
    the data would turn round counts as no evidence, so that good and poor
    can't change places.
    """
    prior, weights = math.log(4), [{"+": math.log(2), "-": -math.log(20), "0": 0.0} for _ in range(n_rules)]
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        good = {p: 1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(weights, p)))) for p in patterns}
        n_good = sum(n * good[p] for p, n in patterns.items())
        prior = math.log((n_good + 1) / (total - n_good + 1))
        for i, w in enumerate(weights):
            for v in "+-0":
                voted = [(n, good[p]) for p, n in patterns.items() if p[i] == v]
                among_good = (1 + sum(n * g for n, g in voted)) / (3 + n_good)
                among_poor = (1 + sum(n * (1 - g) for n, g in voted)) / (3 + total - n_good)
                w[v] = math.log(among_good / among_poor)
            w["+"], w["-"] = max(w["+"], 0.0), min(w["-"], 0.0)
    return VoteModel(prior, tuple(weights))


def judged(counted: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """``counted`` with ``base_failed``, ``p_good`` and ``kept``.

    ``counted`` is read twice and should be a written table. Texts that fail
    the fixed floor are never kept and take no part in the estimation.
    """
    voted = counted.withColumn("base_failed", base_failed()).withColumn("votes", votes(rules))
    patterns = voted.where(~F.col("base_failed")).groupBy("votes").count().collect()
    model = fit_votes({r["votes"]: r["count"] for r in patterns}, len(rules))
    return voted.withColumn("p_good", model.probability(F.col("votes"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their columns as they are."""
    return judged(written(text_counts(docs), "quality-counts")).where("kept").select("document.*")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, posterior probability and verdict for every document."""
    docs = documents(spark, data_dir)
    counts = text_counts(docs).select("document.doc_id", *COUNTS)
    return judged(written(counts, "quality-counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good", "votes"
    )
