"""Streams over fact rows and the operational feed: upserts, KPI summary, quality monitor."""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.clean import filter_date_range, keep_greatest_per_key, require_not_null
from terrace.operators.marts import REQUIRED_FOR_MART, enrich, monthly_kpis
from terrace.operators.quality import REPORT_SCHEMA
from terrace.operators.upsert import plan_upsert
from terrace.sinks.merge import MIN_BUCKETS, ROWS_PER_BUCKET
from terrace.sinks.tables import read_current, replace_table, write_bucketed
from terrace.streaming.common import drain, file_stream, landed_schema

FACT_KEYS = ("order_id", "client_id")


def stream_source_to_fact(
    spark: SparkSession,
    landed: str,
    fact: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 3,
) -> DataFrame:
    """Upsert the operational feed into the fact as files arrive; returns the final fact.

    State: the winning source row per (order_id, client_id) so far, and the
    NULL-key source rows (kept per batch id, so a replay overwrites them).  Each
    micro-batch updates the state and rewrites the fact from the starting fact
    and the state; a later loser changes nothing, a later winner replaces.

    The starting fact and the state are split by key in the same way. So the fact
    is shuffled once, before the first micro-batch, and not in each.
    """
    schema = landed_schema(spark, landed)
    stream = file_stream(spark, landed, schema, max_files_per_trigger).select(*fact.columns)
    keyed = F.col("order_id").isNotNull() & F.col("client_id").isNotNull()
    n_buckets = max(MIN_BUCKETS, fact.count() // ROWS_PER_BUCKET)

    @cache
    def first_fact() -> tuple[DataFrame, DataFrame]:
        """The starting fact: rows with a key, split by it, and those without, which match nothing."""
        without = replace_table(fact.filter(~keyed), root, "first_fact_without_key")
        return write_bucketed(fact.filter(keyed), root, "first_fact", FACT_KEYS, n_buckets), spark.read.parquet(without)

    def apply(batch: DataFrame, batch_id: int) -> None:
        first, first_without_key = first_fact()
        batch.filter(~keyed).write.mode("overwrite").parquet(f"{root}/null_keyed/batch_id={batch_id}")
        state = read_current(spark, root, "source_winners")
        rows = batch.filter(keyed)
        merged = rows if state is None else state.unionByName(rows)
        best = keep_greatest_per_key(merged.repartition(n_buckets, *FACT_KEYS), FACT_KEYS, first=["load_date"])
        winners = write_bucketed(best, root, "source_winners", FACT_KEYS, n_buckets)
        null_keyed = spark.read.parquet(f"{root}/null_keyed").select(*fact.columns)
        plan = plan_upsert(first, winners, FACT_KEYS, ["load_date"])
        try:
            replace_table(plan.result.unionByName(first_without_key).unionByName(null_keyed), root, "fact_transactions")
        finally:
            plan.release()

    drain(stream, checkpoint, apply)
    current = read_current(spark, root, "fact_transactions")
    return fact if current is None else current


def stream_kpi_summary(
    spark: SparkSession,
    landed: str,
    clients: DataFrame,
    products: DataFrame,
    root: str,
    checkpoint: str,
    start=None,
    end=None,
    fact_columns=None,
    max_files_per_trigger: int | None = 3,
) -> DataFrame:
    """Keep the monthly client KPI summary current while fact files arrive.

    State: the surviving row per order (latest load date, ties by greatest
    remaining columns) among in-range rows seen so far.  Each micro-batch
    merges into the survivors and replaces the summary table, which then
    equals the batch summary over every fact row seen.
    """
    schema = landed_schema(spark, landed)
    stream = file_stream(spark, landed, schema, max_files_per_trigger)
    columns = list(fact_columns or stream.columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = filter_date_range(batch.select(*columns), "transaction_date", start, end)
        state = read_current(spark, root, "order_survivors")
        merged = rows if state is None else state.unionByName(rows)
        path = replace_table(keep_greatest_per_key(merged, ["order_id"], first=["load_date"]), root, "order_survivors")
        clean = require_not_null(spark.read.parquet(path), REQUIRED_FOR_MART)
        replace_table(monthly_kpis(enrich(clean, clients, products), ["client_name"]), root, "mart_kpi_summary")

    drain(stream, checkpoint, apply)
    return read_current(spark, root, "mart_kpi_summary")


def stream_quality_monitor(
    spark: SparkSession,
    landed: str,
    root: str,
    checkpoint: str,
    table_name: str,
    load_date,
    as_of,
    revenue: str = "revenue",
    date_column: str = "transaction_date",
    max_files_per_trigger: int | None = 3,
    arrival_delay: str | None = None,
) -> DataFrame:
    """The quality report of a table arriving as a stream, duplicates counted across batches.

    A stateful aggregate counts every distinct whole row; each micro-batch
    writes the rows whose counts changed to a folder named by its batch id.
    The report takes the final count of each distinct row, so duplicates
    spread over micro-batches are counted once each and restarts change nothing.

    The state holds one entry per distinct row.  When files arrive in
    ``load_date`` order, ``arrival_delay`` (e.g. ``"3 days"``) sets a watermark
    on the load date so that entries of days that can no longer receive copies
    are dropped; without it (the default) the input may arrive in any order.
    """
    schema = landed_schema(spark, landed)
    stream = file_stream(spark, landed, schema, max_files_per_trigger)
    columns = stream.columns
    keys = list(columns)
    if arrival_delay:
        stream = stream.withColumn("_arrival", F.col("load_date").cast("timestamp")).withWatermark(
            "_arrival", arrival_delay
        )
        keys.append("_arrival")
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).select(*columns, "_copies")

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/row_counts/batch_id={batch_id}")

    drain(counts, checkpoint, write_updates, output_mode="update")
    updates = spark.read.parquet(f"{root}/row_counts").drop("batch_id")
    final = updates.groupBy(*columns).agg(F.max("_copies").alias("_copies"))
    n = F.col("_copies")
    as_of_lit = F.lit(as_of)
    negative = (
        F.coalesce(F.sum(F.when(F.col(revenue) < 0, n).otherwise(0)), F.lit(0)).cast("bigint")
        if revenue in columns
        else F.lit(None).cast("bigint")
    )
    future = (
        F.coalesce(F.sum(F.when(F.col(date_column) > as_of_lit, n).otherwise(0)), F.lit(0)).cast("bigint")
        if date_column in columns
        else F.lit(None).cast("bigint")
    )
    total = F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    report = final.agg(
        total.alias("total_rows"),
        (total - F.count(F.lit(1))).alias("duplicate_rows"),
        negative.alias("negative_rows"),
        future.alias("future_rows"),
    )
    report = report.select(
        F.lit(table_name).alias("table_name"),
        F.lit(load_date).alias("load_date"),
        "total_rows",
        "duplicate_rows",
        "negative_rows",
        "future_rows",
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("checked_at"),
        (~((F.col("duplicate_rows") > 0) | (F.coalesce("negative_rows", F.lit(0)) > 0))).alias("passed"),
    )
    path = replace_table(report, root, "quality_report")
    return spark.read.schema(REPORT_SCHEMA).parquet(path)
