"""Incremental monthly KPI summary over a stream of fact rows.

Joins and measures are worked out for changed orders only:

1. Every order's surviving row (latest ``load_date``, ties by the greatest
   remaining columns, NULL lowest) is kept in a table, with the micro-batch that
   brought it and the survivor that it replaced.
2. What changed in a micro-batch is joined to the dimensions as signed rows, ``+1``
   for a new survivor and ``-1`` for the one replaced.  They go through the mart's
   NULL filter and measures and are added to a small totals table (one row per
   client name and month).
3. The summary (sums, means, previous month, growth) is derived from the
   totals table, whose size does not grow with the fact.

Every version of the totals table records the id of the micro-batch it
includes, so a micro-batch replayed after a failure is not added twice. One that
stopped before its totals finds its own survivors and derives the same signed
rows from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.columns import date_parts, is_completed, profit, profit_margin_pct
from terrace.operators.clean import filter_date_range, keep_greatest_per_key
from terrace.operators.joins import left_join_dimension
from terrace.operators.marts import CLIENT_ATTRIBUTES, PRODUCT_ATTRIBUTES, REQUIRED_FOR_MART, with_previous_period
from terrace.sinks.tables import read_current, replace_table
from terrace.streaming.common import drain, file_stream, landed_schema

GROUP = ("client_name", "year", "month", "quarter")


def order_survivors(known: DataFrame | None, rows: DataFrame, batch_id: int) -> DataFrame:
    """The survivors after ``rows``, with the ``_batch`` that brought each and the row it ``_replaced``."""
    columns = rows.columns
    best = keep_greatest_per_key(rows, ["order_id"], first=["load_date"]).select(
        "*", F.lit(None).cast(rows.schema).alias("_replaced"), F.lit(batch_id).cast("bigint").alias("_batch")
    )
    if known is None:
        return best
    both = known.withColumn("_known", F.lit(True)).unionByName(best.withColumn("_known", F.lit(False)))
    rest = [c for c in columns if c not in ("order_id", "load_date")]
    by_order = Window.partitionBy("order_id").orderBy(*[F.col(c).desc_nulls_last() for c in ("load_date", *rest, "_known")])
    ranked = both.select("*", F.row_number().over(by_order).alias("_rank"), F.lead(F.struct(*columns)).over(by_order).alias("_next"))
    replaced = F.when(F.col("_known"), F.col("_replaced")).otherwise(F.col("_next"))
    return ranked.where("_rank = 1").select(*columns, replaced.alias("_replaced"), "_batch")


def survivor_deltas(survivors: DataFrame, batch_id: int) -> DataFrame:
    """What a micro-batch changed: its survivors with ``_sign`` 1 and those they replaced with -1."""
    changed = survivors.where(F.col("_batch") == batch_id)
    new = changed.drop("_replaced", "_batch").withColumn("_sign", F.lit(1))
    return new.unionByName(changed.where("_replaced is not null").select("_replaced.*", F.lit(-1).alias("_sign")))


def _signed_totals(deltas: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Signed per-group contributions of survivor changes, measured as mart rows."""
    clean = deltas
    for c in REQUIRED_FOR_MART:
        clean = clean.filter(F.col(c).isNotNull())
    joined = left_join_dimension(clean, clients, ["client_id"], CLIENT_ATTRIBUTES)
    joined = left_join_dimension(joined, products, ["product_id"], PRODUCT_ATTRIBUTES)
    parts = date_parts("transaction_date")
    rows = joined.select(
        "_sign",
        "client_name",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["quarter"].alias("quarter"),
        "order_id",
        "revenue",
        profit().alias("profit"),
        profit_margin_pct().alias("margin"),
        "processing_time",
        is_completed().alias("completed"),
    )
    s = F.col("_sign")

    def signed_sum(c, dtype):
        return F.sum(F.when(F.col(c).isNotNull(), F.col(c) * s)).cast(dtype)

    def signed_count(c):
        return F.sum(F.when(F.col(c).isNotNull(), s).otherwise(0)).cast("bigint")

    return rows.groupBy(*GROUP).agg(
        F.sum(s).cast("bigint").alias("rows"),
        signed_sum("revenue", "decimal(28,2)").alias("sum_revenue"),
        signed_sum("profit", "decimal(29,2)").alias("sum_profit"),
        signed_count("profit").alias("n_profit"),
        signed_sum("margin", "decimal(36,2)").alias("sum_margin"),
        signed_count("margin").alias("n_margin"),
        signed_count("order_id").alias("n_orders"),
        signed_sum("processing_time", "bigint").alias("sum_processing"),
        signed_count("processing_time").alias("n_processing"),
        signed_sum("completed", "bigint").alias("sum_completed"),
    )


TOTALS = (
    ("rows", "bigint"),
    ("sum_revenue", "decimal(28,2)"),
    ("sum_profit", "decimal(29,2)"),
    ("n_profit", "bigint"),
    ("sum_margin", "decimal(36,2)"),
    ("n_margin", "bigint"),
    ("n_orders", "bigint"),
    ("sum_processing", "bigint"),
    ("n_processing", "bigint"),
    ("sum_completed", "bigint"),
)


def _add_totals(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    if current is None:
        return delta
    keys = [current[g].eqNullSafe(delta[g]) for g in GROUP]
    joined = current.alias("c").join(delta.alias("d"), keys, "full_outer")
    out = [F.coalesce(F.col(f"c.{g}"), F.col(f"d.{g}")).alias(g) for g in GROUP]
    for name, dtype in TOTALS:
        out.append(
            (F.coalesce(F.col(f"c.{name}"), F.lit(0)) + F.coalesce(F.col(f"d.{name}"), F.lit(0))).cast(dtype).alias(name)
        )
    return joined.select(*out)


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The monthly KPI summary from the per-group totals."""
    live = totals.filter(F.col("rows") > 0)
    monthly = live.select(
        *GROUP,
        F.col("sum_revenue").alias("total_revenue"),
        F.when(F.col("n_profit") > 0, F.col("sum_profit")).alias("total_profit"),
        F.when(F.col("n_margin") > 0, F.col("sum_margin") / F.col("n_margin").cast("decimal(20,0)"))
        .cast("decimal(30,6)")
        .alias("avg_margin_pct"),
        F.col("n_orders").alias("total_orders"),
        F.when(F.col("n_processing") > 0, F.col("sum_processing") / F.col("n_processing")).alias(
            "avg_processing_time"
        ),
        F.col("sum_completed").alias("completed_orders"),
    )
    return with_previous_period(monthly, "total_revenue", ["client_name"], "prev_month_revenue", "revenue_growth_pct")


def stream_kpi_summary_incremental(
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
    """Keep ``mart_kpi_summary`` current from fact files as they arrive; returns it."""
    schema = landed_schema(spark, landed)
    stream = file_stream(spark, landed, schema, max_files_per_trigger)
    columns = list(fact_columns or stream.columns)
    rows = filter_date_range(stream.select(*columns), "transaction_date", start, end)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = read_current(spark, root, "kpi_totals")
        last = None if current is None else current.agg(F.max("_batch")).first()[0]
        totals = None if current is None else current.drop("_batch")
        if last is None or last < batch_id:
            survivors = order_survivors(read_current(spark, root, "order_survivors"), batch, batch_id)
            survivors = spark.read.parquet(replace_table(survivors, root, "order_survivors"))
            added = _add_totals(totals, _signed_totals(survivor_deltas(survivors, batch_id), clients, products))
            path = replace_table(added.withColumn("_batch", F.lit(batch_id).cast("bigint")), root, "kpi_totals")
            totals = spark.read.parquet(path).drop("_batch")
        replace_table(summary_from_totals(totals), root, "mart_kpi_summary")

    drain(rows, checkpoint, apply)
    return read_current(spark, root, "mart_kpi_summary")
