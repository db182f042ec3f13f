"""Extract and landing jobs over the warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.plans.medallion import ACCOUNT_COLUMNS, ACCOUNT_TABLE, new_layers
from terrace.sinks.tables import raw_partitions_write
from terrace.sources.extract import backfill_windows, extract_full, extract_window, since
from terrace.sources.tables import raw_partition_scan, raw_table_scan, read_table

# Parameters of the example runs: the snapshot date, the extracted change
# window, the start of the scheduled fact upsert and the backfill origin.
SNAPSHOT_DATE = dt.date(2024, 12, 31)
WINDOW_START = dt.datetime(2024, 1, 15)
WINDOW_END = dt.datetime(2024, 1, 16)
SINCE_DATE = dt.date(2024, 12, 1)
BACKFILL_ORIGIN = dt.datetime(2024, 1, 1)


def extract_full_snapshot_job(spark: SparkSession, data_dir: str, load_date=SNAPSHOT_DATE) -> DataFrame:
    """Copy the whole fact into its dated full-load folder and read that folder back."""
    layers = new_layers(spark, "extracts")
    extract_full(read_table(spark, data_dir, "fact_transactions"), layers.raw, "fact_transactions", load_date)
    return raw_partition_scan(spark, layers.raw, "full_load", "fact_transactions", load_date)


def extract_change_window_job(spark: SparkSession, data_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Land the account changes of one half-open window and read the folder back."""
    layers = new_layers(spark, "extracts")
    source = read_table(spark, data_dir, ACCOUNT_TABLE).select(*ACCOUNT_COLUMNS)
    extract_window(source, layers.raw, ACCOUNT_TABLE, "last_updated_date", start, end)
    return raw_partition_scan(spark, layers.raw, "incremental", ACCOUNT_TABLE, start.date())


def extract_since_date_job(spark: SparkSession, data_dir: str, start=SINCE_DATE) -> DataFrame:
    """Operational source rows loaded on or after the start date."""
    return since(read_table(spark, data_dir, "source_transactions"), "load_date", start)


def tumbling_window_backfill_job(spark: SparkSession, data_dir: str, origin=BACKFILL_ORIGIN) -> DataFrame:
    """Land every change in its daily window's folder in one job; one summary row per window.

    The summary is computed from the landed folders, so it also checks them.
    """
    layers = new_layers(spark, "extracts")
    source = read_table(spark, data_dir, ACCOUNT_TABLE).select(*ACCOUNT_COLUMNS)
    backfill_windows(source, layers.raw, ACCOUNT_TABLE, "last_updated_date", origin)
    landed = raw_table_scan(spark, layers.raw, "incremental", ACCOUNT_TABLE)
    start = F.col("load_date").cast("timestamp_ntz")
    return (
        landed.groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
        .select(
            start.alias("window_start"),
            (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
            "rows",
            "distinct_ids",
        )
    )


def raw_landing_by_load_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the operational feed by load date and count the rows of each landed folder."""
    layers = new_layers(spark, "extracts")
    raw_partitions_write(read_table(spark, data_dir, "source_transactions"), layers.raw, "incremental", "source_transactions")
    landed = raw_table_scan(spark, layers.raw, "incremental", "source_transactions")
    return landed.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))

