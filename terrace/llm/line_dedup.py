"""Drop lines that many documents share.

Lines are exploded and keyed by their normalised text, the documents of each
key are counted, and every document is put together again from the lines whose
key stayed under the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.common import WHITE_SPACE, documents, text_key, written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), _UPPER, _LOWER)


def _hashed(key: Column) -> list[Column]:
    """Two independent 64-bit hashes, so that different keys don't meet."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def frequent_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Hashes (``h1``, ``h2``) of the line keys that at least ``min_documents`` rows hold."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    return (
        docs.select(F.explode(keys).alias("key"))
        .where(F.char_length("key") >= min_length)
        .groupBy(*_hashed(F.col("key")))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_documents)
        .select("h1", "h2")
    )


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """All columns of ``docs`` in ``document``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Each row counts as one document, repeated rows and equal ids included. A
    key of ``min_length`` code points or more that ``min_documents`` rows hold
    loses all its lines everywhere. A NULL or empty text is one empty line.

    Which lines go depends on the text alone, so the positions are gathered
    once for each distinct text and meet the documents by the text's key.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), text.alias("text"))
    # Written, so that its size is known and a short list is sent to every task.
    frequent = written(frequent_lines(rows, min_documents, min_length), "frequent-lines")
    lines = rows.select(
        text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line")
    )
    dropped = (
        lines.select("text_key", "at", *_hashed(line_key(F.col("line"))))
        .join(frequent, ["h1", "h2"])
        .groupBy("text_key")
        .agg(F.collect_set("at").alias("dropped"))
    )
    all_lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return (
        rows.withColumn("text_key", text_key(F.col("text")))
        .join(dropped, "text_key", "left")
        .withColumn("lines", all_lines)
        .withColumn("kept", kept)
        .select(
            "document",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("kept_text"),
        )
    )


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and the SHA-256 of what is left, for every document."""
    return drop_frequent_lines(documents(spark, data_dir)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
