"""Quality jobs: reports, the gate, profiles and key checks over the warehouse tables."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import as_date
from terrace.operators.clean import keep_greatest_per_key
from terrace.operators.quality import (
    REPORT_SCHEMA,
    QualityGateFailed,
    approx_distinct,
    approx_profile,
    date_range,
    enforce_gate,
    freshness,
    gate_verdict,
    null_profile,
    quality_report,
    quality_report_by,
    summary_counts,
)
from terrace.sources.tables import read_table

log = logging.getLogger(__name__)

# Label and reference date of the checks: batches are labelled 2024-12-31 and
# dates after 2025-01-01 count as future.
REPORT_LOAD_DATE = dt.date(2024, 12, 31)
AS_OF = dt.date(2025, 1, 1)
# Input tables of the warehouse, in report order.
WAREHOUSE_TABLES = (
    "fact_transactions",
    "source_transactions",
    "dim_clients",
    "dim_products",
    "account_changes",
    "accounts_silver",
    "retail_orders",
)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class QualityCheck:
    """A quality report together with the details printed beside it."""

    report: DataFrame
    report_row: dict
    null_counts: dict = field(default_factory=dict)
    min_date: dt.date | None = None
    max_date: dt.date | None = None
    latest_load_date: dt.date | None = None


def check_table(
    df: DataFrame, table_name: str, load_date=REPORT_LOAD_DATE, as_of=AS_OF, now: dt.datetime | None = None
) -> QualityCheck:
    """Run the quality job on one table: report, NULL profile, date range and freshness.

    Everything comes from one aggregate over the table's whole-row groups,
    collected as one row, so the table is read once.  Future dates produce a
    warning.
    """
    now = now or utc_now()
    row = summary_counts(df, as_of, with_details=True).first().asDict()
    report_row = {
        "table_name": table_name,
        "load_date": as_date(load_date),
        "total_rows": row["total_rows"],
        "duplicate_rows": row["duplicate_rows"],
        "negative_rows": row["negative_rows"],
        "future_rows": row["future_rows"],
        "checked_at": now,
        "passed": row["passed"],
    }
    spark = df.sparkSession
    check = QualityCheck(report=spark.createDataFrame([report_row], REPORT_SCHEMA), report_row=report_row)
    check.null_counts = {c: row[f"null_{c}"] for c in df.columns}
    check.min_date, check.max_date = row.get("min_date"), row.get("max_date")
    check.latest_load_date = row.get("latest_load_date")
    row = report_row
    log.info("quality of %s: %s", table_name, row)
    log.info("NULL profile of %s: %s", table_name, check.null_counts)
    log.info("dates of %s: %s..%s, latest load %s", table_name, check.min_date, check.max_date, check.latest_load_date)
    if (row.get("future_rows") or 0) > 0:
        log.warning("%s has %d rows dated after %s", table_name, row["future_rows"], as_of)
    return check


def gate(df: DataFrame, table_name: str, as_of=AS_OF, raise_on_failure: bool = True) -> DataFrame:
    """Evaluate the quality gate; raise ``QualityGateFailed`` naming the failed checks.

    The verdict row is produced first and travels on the exception.
    """
    report = quality_report(df, table_name, REPORT_LOAD_DATE, as_of, utc_now())
    row = gate_verdict(report).first().asDict()
    verdict = df.sparkSession.createDataFrame([row], gate_verdict(report).schema)
    if raise_on_failure:
        try:
            enforce_gate(row)
        except QualityGateFailed as err:
            err.verdict = verdict
            raise
    return verdict


# ---------------------------------------------------------------- jobs


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the transaction fact, with its NULL profile, date range and freshness logged."""
    return check_table(read_table(spark, data_dir, "fact_transactions"), "fact_transactions").report


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate verdict for the transaction fact.

    Returns the verdict row; a failing verdict is logged as an error.  Loads
    that must stop call ``gate`` with ``raise_on_failure=True``.
    """
    fact = read_table(spark, data_dir, "fact_transactions")
    try:
        return gate(fact, "fact_transactions")
    except QualityGateFailed as err:
        log.error("%s", err)
        return err.verdict


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the transaction fact."""
    return null_profile(read_table(spark, data_dir, "fact_transactions"))


def transaction_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest transaction date of the fact, and its NULL dates."""
    return date_range(read_table(spark, data_dir, "fact_transactions"))


def load_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load date of the operational feed and how many rows carry it."""
    return freshness(read_table(spark, data_dir, "source_transactions"))


def quality_report_by_load_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and verdict per load date of the operational feed."""
    return quality_report_by(read_table(spark, data_dir, "source_transactions"), ["load_date"], AS_OF)


def quality_report_all_tables_job(spark: SparkSession, data_dir: str, tables=WAREHOUSE_TABLES) -> DataFrame:
    """One quality report row per warehouse input table, computed in one Spark job.

    Each table adapts its checks to the columns it has: without ``revenue``
    or ``transaction_date`` the matching count is NULL.
    """
    now = utc_now()
    reports = [quality_report(read_table(spark, data_dir, t), t, REPORT_LOAD_DATE, AS_OF, now) for t in tables]
    return reduce(DataFrame.unionByName, reports)


def orphan_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose client or product key is NULL or missing from its dimension."""
    fact = read_table(spark, data_dir, "fact_transactions")
    parts = []
    for dimension, table, key in (("client", "dim_clients", "client_id"), ("product", "dim_products", "product_id")):
        known = read_table(spark, data_dir, table).select(key).distinct().withColumn("_known", F.lit(True))
        keyed = fact.select(key).join(known, key, "left")
        unknown = F.col(key).isNotNull() & F.col("_known").isNull()
        parts.append(
            keyed.agg(
                F.lit(dimension).alias("dimension"),
                F.count(F.lit(1)).alias("fact_rows"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
                F.count_if(unknown).alias("unknown_keys"),
                F.count_distinct(F.when(unknown, F.col(key))).alias("unknown_distinct"),
            )
        )
    return parts[0].unionByName(parts[1])


def dimension_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension ids listed more than once, with their copies and distinct versions."""
    parts = []
    for dimension, table, key in (("client", "dim_clients", "client_id"), ("product", "dim_products", "product_id")):
        dim = read_table(spark, data_dir, table)
        versions = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = versions.groupBy(key).agg(
            F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
        )
        parts.append(
            per_id.filter(F.col("copies") > 1).select(
                F.lit(dimension).alias("dimension"), F.col(key).alias("id"), "copies", "versions"
            )
        )
    return parts[0].unionByName(parts[1])


def approx_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the fact: exact NULL count and approximate distinct count."""
    return approx_profile(read_table(spark, data_dir, "fact_transactions"))


def approx_active_clients_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct clients and exact rows per month over the whole fact."""
    fact = read_table(spark, data_dir, "fact_transactions").filter(F.col("transaction_date").isNotNull())
    monthly = fact.select(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"), "client_id"
    )
    return approx_distinct(
        monthly, ["year", "month"], "client_id", name="approx_clients", extra_aggs=[F.count(F.lit(1)).alias("rows")]
    )


def processing_time_percentiles_job(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of processing time per year and status.

    ``percentile_approx`` with ``accuracy`` 10,000 returns values whose rank is
    within 0.01% of the exact rank, from mergeable per-task summaries.
    """
    fact = read_table(spark, data_dir, "fact_transactions")
    pct = F.percentile_approx("processing_time", [0.5, 0.95], accuracy)
    return (
        fact.groupBy(F.year("transaction_date").alias("year"), "status")
        .agg(F.count("processing_time").alias("n"), pct.alias("_p"))
        .select("year", "status", "n", F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p95"))
    )


def fact_order_dedup_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id: the most recently loaded version (NULL ids are one group)."""
    fact = read_table(spark, data_dir, "fact_transactions")
    return keep_greatest_per_key(fact, ["order_id"], first=["load_date"])
