"""Mart jobs: the business performance mart, the KPI summaries and reports on them.

Each ``*_job(spark, data_dir)`` reads the warehouse tables from ``data_dir``
and returns a DataFrame.  Jobs that replace a mart table write it under the
session's shared folder (see ``terrace.session.shared_root``) and return the
rows read back from the written table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.columns import as_date
from terrace.operators.clean import counted, filter_date_range, latest_per_key, preview, require_not_null
from terrace.operators.marts import REQUIRED_FOR_MART, enrich, monthly_kpis
from terrace.session import table_folder
from terrace.sinks.tables import replace_table
from terrace.sources.tables import read_table

log = logging.getLogger(__name__)

# The reporting period of the marts: 2019-01-01 to 2024-12-31, both inclusive.
MART_START = "2019-01-01"
MART_END = "2024-12-31"
# The client of the client-specific mart report.
REPORT_CLIENT_ID = 5000042


@dataclass
class MartBuild:
    mart: DataFrame
    path: str
    rows_read: int
    rows_deduplicated: int
    rows_clean: int
    rows_enriched: int

    @property
    def rows_removed(self) -> int:
        return self.rows_read - self.rows_clean


def load_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fact and its two dimensions."""
    return (
        read_table(spark, data_dir, "fact_transactions"),
        read_table(spark, data_dir, "dim_clients"),
        read_table(spark, data_dir, "dim_products"),
    )


def build_business_mart(
    fact: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    out_root: str,
    start=MART_START,
    end=MART_END,
    client_id: int | None = None,
) -> MartBuild:
    """Build and write ``mart_business_performance``, counting rows at each stage.

    ``client_id`` limits the mart to the orders whose surviving row is that
    client's.

    The counts are gathered by observers riding on the single write job, so
    the fact is read once.
    """
    in_range, read_obs = counted(filter_date_range(fact, "transaction_date", start, end), "rows_read")
    survivors, dedup_obs = counted(latest_per_key(in_range, ["order_id"], "load_date"), "rows_deduplicated")
    clean = require_not_null(survivors, REQUIRED_FOR_MART)
    if client_id is not None:
        clean = clean.filter(F.col("client_id") == client_id)
    clean, clean_obs = counted(clean, "rows_clean")
    mart, mart_obs = counted(enrich(clean, clients, products), "rows_enriched")
    path = replace_table(mart, out_root, "mart_business_performance")
    build = MartBuild(
        mart=fact.sparkSession.read.parquet(path),
        path=path,
        rows_read=read_obs.get["rows"],
        rows_deduplicated=dedup_obs.get["rows"],
        rows_clean=clean_obs.get["rows"],
        rows_enriched=mart_obs.get["rows"],
    )
    log.info(
        "mart_business_performance: read %d, removed %d, enriched %d",
        build.rows_read,
        build.rows_removed,
        build.rows_enriched,
    )
    return build


def mart_rows(spark: SparkSession, data_dir: str, start=MART_START, end=MART_END) -> DataFrame:
    """The business performance mart as a lazy plan (not written)."""
    fact, clients, products = load_star(spark, data_dir)
    in_range = filter_date_range(fact, "transaction_date", start, end)
    clean = require_not_null(latest_per_key(in_range, ["order_id"], "load_date"), REQUIRED_FOR_MART)
    return enrich(clean, clients, products)


# ---------------------------------------------------------------- jobs


def business_performance_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the business performance mart for the reporting period."""
    fact, clients, products = load_star(spark, data_dir)
    return build_business_mart(fact, clients, products, table_folder(spark, "marts")).mart


def monthly_kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, derive ``mart_kpi_summary`` from the written mart, and return it."""
    fact, clients, products = load_star(spark, data_dir)
    root = table_folder(spark, "marts")
    build = build_business_mart(fact, clients, products, root)
    path = replace_table(monthly_kpis(build.mart, ["client_name"]), root, "mart_kpi_summary")
    return spark.read.parquet(path)


def monthly_kpi_by_client_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per client id, so namesakes stay apart."""
    return monthly_kpis(mart_rows(spark, data_dir), ["client_id"])


def monthly_kpi_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per product category."""
    return monthly_kpis(mart_rows(spark, data_dir), ["product_category"])


def monthly_kpi_by_region_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per client region and segment."""
    return monthly_kpis(mart_rows(spark, data_dir), ["client_region", "client_segment"])


def client_lifetime_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals per client id: first and last dates, sums and distinct counts.

    Repeated dimension rows double the sums but not the distinct counts. The rows
    of an order are copies of one fact row and leave the mart next to each other,
    sorted by order, so each order becomes one row first. A client's months are
    bits of one number a year. So no table of distinct values is held in memory.
    """
    # The greatest struct is found in sorted rows; single columns would need a hash table of all orders of a task.
    order = F.max(F.struct("client_id", "transaction_date", "year", "month", "is_completed")).alias("_order")
    orders = mart_rows(spark, data_dir).groupBy("order_id").agg(order, F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    years = range(as_date(MART_START).year, as_date(MART_END).year + 1)
    months = [F.coalesce(F.bit_count(F.bit_or(F.when(F.col("year") == y, F.expr("shiftleft(1, month)")))), F.lit(0)) for y in years]
    return orders.select("order_id", "_order.*", "revenue", "profit").groupBy("client_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(29,2)").alias("total_profit"),
        F.count("order_id").alias("total_orders"),
        reduce(Column.__add__, months).cast("bigint").alias("active_months"),
        F.count(F.when(F.col("is_completed") == 1, F.col("order_id"))).alias("completed_orders"),
    )


def top_clients_per_year_job(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` clients by yearly revenue; equal sums go to the smaller client id.

    ``row_number() <= top_n`` lets Spark keep only each task's local top rows
    per year before the shuffle (window group limit).
    """
    yearly = (
        mart_rows(spark, data_dir)
        .groupBy("year", "client_id")
        .agg(F.max("client_name").alias("client_name"), F.sum("revenue").alias("total_revenue"))
    )
    w = Window.partitionBy("year").orderBy(F.col("total_revenue").desc_nulls_last(), F.col("client_id").asc_nulls_first())
    ranked = yearly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select("year", "rank", "client_id", "client_name", "total_revenue")


def active_clients_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct clients and orders, and revenue, per month of the mart."""
    return (
        mart_rows(spark, data_dir)
        .groupBy("year", "month")
        .agg(
            F.count_distinct("client_id").alias("active_clients"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


def client_performance_mart_job(spark: SparkSession, data_dir: str, client_id: int = REPORT_CLIENT_ID) -> DataFrame:
    """The business performance mart restricted to one client id."""
    return mart_rows(spark, data_dir).filter(F.col("client_id") == F.lit(client_id))


def mart_row_loss_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, deduplicated, clean, removed and enriched in one mart build."""
    fact, clients, products = load_star(spark, data_dir)
    build = build_business_mart(fact, clients, products, table_folder(spark, "marts"))
    row = (build.rows_read, build.rows_deduplicated, build.rows_clean, build.rows_removed, build.rows_enriched)
    return spark.createDataFrame(
        [row],
        "rows_read bigint, rows_deduplicated bigint, rows_clean bigint, rows_removed bigint, rows_enriched bigint",
    )


def mart_preview_top5_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five mart rows by order id, client, product, category, segment, region (NULLs first)."""
    order = ["order_id", "client_name", "product_name", "product_category", "client_segment", "client_region"]
    return preview(mart_rows(spark, data_dir), 5, [F.col(c).asc_nulls_first() for c in order])
