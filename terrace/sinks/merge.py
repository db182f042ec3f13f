"""Upserts into layer tables that rewrite only the hash buckets whose keys a batch carries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.sinks.tables import BUCKET, NO_KEY, current_buckets, current_version, new_version_path

log = logging.getLogger(__name__)

#: A new table gets a bucket for so many rows.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8
#: Tasks that share the merge of a large bucket.
PARTS = 8


def bucket_of(keys: Sequence[str], n_buckets: int) -> Column:
    """The bucket of a row, such as ``7of16``: a hash of its keys, or ``NO_KEY`` if one of them is NULL."""
    missing = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    number = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    return F.when(missing, F.lit(NO_KEY)).otherwise(F.concat(number.cast("string"), F.lit(f"of{n_buckets}")))


def merged_buckets(target: DataFrame, batch: DataFrame, keys: Sequence[str], recency: Sequence[str], n_buckets: int) -> DataFrame:
    """``target`` after an upsert of ``batch`` by the rules of ``terrace.operators.upsert``, with the bucket of each row.

    Rows are dealt by bucket, which is how they are written, and a window finds
    the winner of each key there. So every row is shuffled once, and nothing is
    cached.
    """
    cols, from_batch, part = target.columns, "_from_batch", "_part"
    if missing := [c for c in cols if c not in batch.columns]:
        raise ValueError(f"batch lacks target columns: {missing}")
    rows = target.withColumn(from_batch, F.lit(False)).unionByName(batch.select(*cols).withColumn(from_batch, F.lit(True)))
    rows = rows.withColumn(BUCKET, bucket_of(keys, n_buckets)).withColumn(part, F.pmod(F.hash(*keys), F.lit(PARTS)))
    order = [*recency, *[c for c in cols if c not in keys and c not in recency]]
    by_key = Window.partitionBy(BUCKET, part, *keys).orderBy(F.desc(from_batch), *[F.col(c).desc_nulls_last() for c in order])
    # Rows of the batch come first in their key, so one at the end has no row of the target to replace.
    keyed = rows.where(F.col(BUCKET) != NO_KEY).repartition(BUCKET, part).select(
        "*", F.first(F.struct(from_batch, *cols)).over(by_key).alias("_best"), F.lead(from_batch).over(by_key).isNull().alias("_last")
    )
    keyed = keyed.where(~F.col(from_batch) | F.col("_last")).select(
        *[F.when(F.col("_best")[from_batch], F.col("_best")[c]).otherwise(F.col(c)).alias(c) for c in cols], BUCKET
    )
    return keyed.unionByName(rows.where(F.col(BUCKET) == NO_KEY).drop(from_batch, part).hint("rebalance", BUCKET))


def read_buckets(spark: SparkSession, root: str, table: str, wanted: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """The rows of some buckets of the current ``table``; its ``schema`` is looked up if it isn't given."""
    schema = schema or spark.read.parquet(current_version(spark, root, table)).schema
    folders = [folder for bucket, folder in current_buckets(spark, root, table).items() if bucket in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def overwrite_buckets(rows: DataFrame, root: str, table: str, keys: Sequence[str], n_buckets: int) -> None:
    """Make ``rows`` the whole content of their buckets; rows without a key are added."""
    _write(rows, new_version_path(root, table) + "-merge", keys, n_buckets)


def _write(rows: DataFrame, path: str, keys: Sequence[str], n_buckets: int) -> None:
    # The rows of a bucket come together first, so that it becomes one file, or several if it is large.
    dealt = rows if BUCKET in rows.columns else rows.withColumn(BUCKET, bucket_of(keys, n_buckets)).hint("rebalance", BUCKET)
    dealt.write.mode("append").partitionBy(BUCKET).parquet(path)


def replace_buckets(rows: DataFrame, root: str, table: str, keys: Sequence[str], n_buckets: int) -> str:
    """Write ``rows`` as the whole of ``table``, split by ``keys``; returns what to read."""
    path = new_version_path(root, table) + "-buckets"
    # An empty file keeps the schema of a table without rows.
    rows.drop(BUCKET).limit(0).write.parquet(f"{path}/{BUCKET}={NO_KEY}")
    _write(rows, path, keys, n_buckets)
    return current_version(rows.sparkSession, root, table)


def merge_table(
    batch: DataFrame,
    root: str,
    table: str,
    keys: Sequence[str],
    recency: Sequence[str] = (),
    seed: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> str:
    """Merge ``batch`` into the current ``table`` on ``keys``; returns what to read.

    Only buckets that hold a key of the batch are read and written again. An
    empty batch writes nothing. A table has one writer at a time; readers keep
    the state that they started with.

    The first merge writes the whole table: ``seed`` merged with the batch, or
    without a ``seed`` the batch as it is. So does a merge into a version that
    was not split by key.
    """
    spark = batch.sparkSession
    path, buckets = current_version(spark, root, table), current_buckets(spark, root, table)
    if path is not None and not buckets:
        seed = spark.read.parquet(path)
    if not buckets:
        n_buckets = max(MIN_BUCKETS, (batch if seed is None else seed).count() // rows_per_bucket)
        if seed is None:
            return replace_buckets(batch, root, table, keys, n_buckets)
        return replace_buckets(merged_buckets(seed, batch, keys, recency, n_buckets), root, table, keys, n_buckets)
    known = [b for b in buckets if b != NO_KEY]
    n_buckets = int(known[0].split("of")[1]) if known else MIN_BUCKETS
    schema = spark.read.parquet(path).schema
    batch = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    touched = [r[0] for r in batch.select(bucket_of(keys, n_buckets)).distinct().collect()]
    log.info("merge into %s: %d of %d buckets", table, len(touched), n_buckets)
    if not touched:
        return path
    if len({*touched} - {NO_KEY}) == n_buckets:
        merged = merged_buckets(spark.read.schema(schema).parquet(path), batch, keys, recency, n_buckets)
        _write(merged, new_version_path(root, table) + "-buckets", keys, n_buckets)
    else:
        target = read_buckets(spark, root, table, [b for b in touched if b != NO_KEY], schema)
        overwrite_buckets(merged_buckets(target, batch, keys, recency, n_buckets), root, table, keys, n_buckets)
    return current_version(spark, root, table)
