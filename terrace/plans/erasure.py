"""Erasure of closed accounts from the raw change folders, Silver and Gold."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import ntz_literal
from terrace.plans.accounts import account_history
from terrace.plans.medallion import (
    ACCOUNT_COLUMNS,
    ACCOUNT_TABLE,
    Layers,
    TableLoad,
    account_load,
    catch_up,
    land_raw_batches,
    load_to_gold,
    new_layers,
    register_silver,
    utc_now,
)
from terrace.sinks.merge import MIN_BUCKETS, replace_buckets
from terrace.sinks.tables import current_buckets, raw_partition_write, raw_partitions_write, read_current, register_table, remove_superseded, replace_table
from terrace.sources.tables import read_table

log = logging.getLogger(__name__)

#: Accounts closed before this instant are erased.
CLOSED_BEFORE = dt.datetime(2024, 3, 25)


def closed_accounts(rows: DataFrame, before: dt.datetime) -> DataFrame:
    """Ids whose current version is inactive and began before an instant; an unknown status isn't closed."""
    closed = F.col("is_current") & ~F.col("is_active") & (F.col("valid_from") < ntz_literal(before))
    return account_history(rows).where(closed).select("id")


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of other accounts; those without an id stay."""
    return rows.join(ids, "id", "left_anti").select(*rows.columns)


def erase_from_raw(spark: SparkSession, layers: Layers, table: str, ids: DataFrame) -> None:
    """Write the dated raw folders that hold one of ``ids`` again without them; all others stay untouched."""
    folder = f"{layers.raw}/incremental/{table}"
    raw = spark.read.parquet(folder)
    dates = [r[0] for r in raw.join(ids, "id", "left_semi").select("load_date").distinct().collect()]
    if not dates:
        return
    # A folder can't be read while it is replaced, so what stays is written elsewhere first.
    kept = _without(raw.where(F.col("load_date").isin(dates)), ids)
    kept = spark.read.schema(kept.schema).parquet(replace_table(kept, layers.root, "kept_raw_rows"))
    raw_partitions_write(kept, layers.raw, "incremental", table)
    left = {r[0] for r in kept.select("load_date").distinct().collect()}
    for emptied in set(dates) - left:
        raw_partition_write(kept.drop("load_date").limit(0), layers.raw, "incremental", table, emptied)


def erase_accounts(spark: SparkSession, layers: Layers, spec: TableLoad, ids: DataFrame) -> DataFrame:
    """Remove all rows of ``ids`` from the three layers; returns how many each of them lost.

    Silver and Gold are replaced, and their older versions removed as far as this
    program wrote them; others are named in the log for the owner of the storage.
    An account without any row in the layers is listed with zeros.
    """
    ids = spark.read.parquet(replace_table(ids.distinct(), layers.root, "erased_accounts"))
    gold_table = f"{spec.table}_gold"
    held = {
        "raw_rows": spark.read.parquet(f"{layers.raw}/incremental/{spec.table}"),
        "silver_rows": read_current(spark, layers.silver, spec.table),
        "gold_rows": read_current(spark, layers.gold, gold_table),
    }
    report = ids.select("id", *[F.lit(0).cast("bigint").alias(c) for c in held])
    for layer, rows in held.items():
        found = rows.join(ids, "id", "left_semi")
        report = report.unionByName(found.select("id", *[F.lit(int(c == layer)).cast("bigint").alias(c) for c in held]))
    report = replace_table(report.groupBy("id").agg(*[F.sum(c).alias(c) for c in held]), layers.root, "erasure_report")

    buckets = [b for b in current_buckets(spark, layers.silver, spec.table) if "of" in b]
    n_buckets = int(buckets[0].split("of")[1]) if buckets else MIN_BUCKETS
    silver = held["silver_rows"].drop("_bucket")
    register_silver(spark, layers, spec.table, replace_buckets(_without(silver, ids), layers.silver, spec.table, spec.keys, n_buckets))
    gold = replace_table(_without(held["gold_rows"], ids), layers.gold, gold_table)
    register_table(spark, "gold", gold_table, gold, database_location=layers.catalog("gold"))
    erase_from_raw(spark, layers, spec.table, ids)
    for root, table in ((layers.silver, spec.table), (layers.gold, gold_table)):
        for folder in remove_superseded(spark, root, table):
            log.warning("%s still holds erased accounts", folder)
    return spark.read.parquet(report)


def load_layers(spark: SparkSession, data_dir: str) -> tuple[Layers, TableLoad]:
    """New layers with every daily batch landed and loaded into Silver, and Gold built on it."""
    layers, spec = new_layers(spark, "erasure"), account_load(spark, data_dir)
    changes = read_table(spark, data_dir, ACCOUNT_TABLE)
    land_raw_batches(changes, layers)
    load_to_gold(spark, layers, spec, spark.read.parquet(catch_up(spark, layers, spec, changes, utc_now())))
    return layers, spec


def closed_account_erasure_job(spark: SparkSession, data_dir: str, before: dt.datetime = CLOSED_BEFORE) -> DataFrame:
    """Erase the accounts closed before an instant and return the rows removed from each layer."""
    layers, spec = load_layers(spark, data_dir)
    rows = [read_table(spark, data_dir, t).select(*ACCOUNT_COLUMNS) for t in ("accounts_silver", ACCOUNT_TABLE)]
    return erase_accounts(spark, layers, spec, closed_accounts(rows[0].unionByName(rows[1]), before))
