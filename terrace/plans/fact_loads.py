"""Fact loads: the scheduled upsert of the operational feed, its diff, and the daily refresh."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.marts import monthly_kpis
from terrace.operators.quality import QualityGateFailed, enforce_gate
from terrace.plans.marts import MART_END, MART_START, build_business_mart
from terrace.plans.quality import AS_OF, check_table
from terrace.session import run_folder
from terrace.sinks.merge import merge_table
from terrace.sinks.tables import current_version, mark_committed, new_version_path, read_current, remove_superseded, replace_table
from terrace.sources.extract import since
from terrace.sources.tables import read_table

log = logging.getLogger(__name__)

FACT_KEYS = ("order_id", "client_id")
FACT_RECENCY = ("load_date",)
# Start of the scheduled upsert window.
UPSERT_START = dt.date(2024, 10, 1)


def stage_source(source: DataFrame, root: str, start) -> DataFrame:
    """Write the qualifying source rows to a staging table and read them back.

    The merge then reads a stable copy: the operational source may change
    while the merge runs, and a retried merge sees the same rows.
    """
    path = replace_table(since(source, "load_date", start), root, "staging_source_transactions")
    return source.sparkSession.read.parquet(path)


def upsert_fact(fact: DataFrame, staged: DataFrame, root: str) -> tuple[DataFrame, str]:
    """Merge staged source rows into the fact on (order_id, client_id) and write what changed.

    ``fact`` is what the first merge under ``root`` starts from.
    """
    path = merge_table(staged, root, "fact_transactions", FACT_KEYS, FACT_RECENCY, seed=fact)
    return fact.sparkSession.read.parquet(path), path


def fact_upsert_from_source_job(spark: SparkSession, data_dir: str, start=UPSERT_START) -> DataFrame:
    """Upsert the operational rows loaded since ``start`` into the fact; return the new fact."""
    root = run_folder(spark, "fact_loads")
    staged = stage_source(read_table(spark, data_dir, "source_transactions"), root, start)
    new_fact, _ = upsert_fact(read_table(spark, data_dir, "fact_transactions"), staged, root)
    return new_fact


def source_fact_diff(fact: DataFrame, source: DataFrame) -> DataFrame:
    """Classify each source key as insert, update or same against the fact.

    One row per winning source row (``same`` when every fact row with the key
    equals the winner in all columns, NULLs equal).  NULL-key source rows never
    match: each is an insert touching no fact row.
    """
    keys = list(FACT_KEYS)
    cols = fact.columns
    rest = [c for c in cols if c not in keys and c not in FACT_RECENCY]
    keyed = source.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    ranked = F.max(F.struct(*[F.col(c) for c in list(FACT_RECENCY) + rest]))
    winners = keyed.groupBy(*keys).agg(ranked.alias("_w"), F.count(F.lit(1)).alias("source_rows"))
    winners = winners.select(*keys, "source_rows", *[F.col(f"_w.{c}").alias(f"_w_{c}") for c in list(FACT_RECENCY) + rest])
    same_row = F.lit(True)
    for c in list(FACT_RECENCY) + rest:
        same_row = same_row & fact[c].eqNullSafe(F.col(f"_w_{c}"))
    touched = (
        fact.join(winners, [fact[k] == winners[k] for k in keys], "inner")
        .groupBy(*[winners[k] for k in keys])
        .agg(F.count(F.lit(1)).alias("target_rows"), F.count_if(same_row).alias("equal_rows"))
    )
    diff = winners.join(touched, keys, "left").select(
        *keys,
        F.when(F.col("target_rows").isNull(), "insert")
        .when(F.col("equal_rows") == F.col("target_rows"), "same")
        .otherwise("update")
        .alias("action"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        F.col("source_rows").cast("bigint"),
    )
    null_keyed = source.filter(F.col(keys[0]).isNull() | F.col(keys[1]).isNull()).select(
        *keys, F.lit("insert").alias("action"), F.lit(0).cast("bigint").alias("target_rows"),
        F.lit(1).cast("bigint").alias("source_rows"),
    )
    return diff.unionByName(null_keyed)


def source_fact_diff_job(spark: SparkSession, data_dir: str, start=UPSERT_START) -> DataFrame:
    """Insert/update/same classification of the source keys loaded since ``start``."""
    source = since(read_table(spark, data_dir, "source_transactions"), "load_date", start)
    return source_fact_diff(read_table(spark, data_dir, "fact_transactions"), source)


@dataclass
class Refresh:
    fact: DataFrame
    report: DataFrame | None = None
    mart: DataFrame | None = None
    kpis: DataFrame | None = None


def refresh_business_marts(
    spark: SparkSession,
    data_dir: str,
    root: str,
    upsert_start=UPSERT_START,
    start=MART_START,
    end=MART_END,
    client_id: int | None = None,
) -> Refresh:
    """Upsert, quality-check the new fact, and rebuild both marts when the gate passes.

    Source rows loaded since ``upsert_start`` are merged.  The marts cover the
    transactions from ``start`` to ``end``, of one client when ``client_id``
    is given.
    The new fact is written before the check.  When the gate fails,
    ``QualityGateFailed`` is raised (carrying the ``Refresh`` so far as
    ``err.refresh``) and the marts are not touched.
    """
    staged = stage_source(read_table(spark, data_dir, "source_transactions"), root, upsert_start)
    new_fact, _ = upsert_fact(read_table(spark, data_dir, "fact_transactions"), staged, root)
    check = check_table(new_fact, "fact_transactions", as_of=AS_OF)
    result = Refresh(fact=new_fact, report=check.report)
    try:
        enforce_gate(check.report_row)
    except QualityGateFailed as err:
        err.refresh = result
        raise
    build = build_business_mart(
        new_fact,
        read_table(spark, data_dir, "dim_clients"),
        read_table(spark, data_dir, "dim_products"),
        root,
        start,
        end,
        client_id,
    )
    kpi_path = replace_table(monthly_kpis(build.mart, ["client_name"]), root, "mart_kpi_summary")
    result.mart, result.kpis = build.mart, spark.read.parquet(kpi_path)
    return result


def refresh_business_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh; returns the new fact it wrote.

    A failed gate is logged as an error and leaves the marts untouched; the
    written fact is still returned so the failed batch can be inspected.
    """
    try:
        return refresh_business_marts(spark, data_dir, run_folder(spark, "refresh")).fact
    except QualityGateFailed as err:
        log.error("refresh stopped before the marts: %s", err)
        return err.refresh.fact


# ---------------------------------------------------------------- repair


@dataclass
class RepairedFact:
    fact: DataFrame
    quarantine: DataFrame
    copies_removed: int
    rows_quarantined: int


def repair_fact(fact: DataFrame, root: str) -> RepairedFact:
    """Write the fact without surplus copies and rows of negative revenue; the latter go to a quarantine table.

    Equal rows, NULLs included, become one. Repairing a repaired fact changes nothing.
    """
    spark = fact.sparkSession
    negative = F.coalesce(F.col("revenue") < 0, F.lit(False))
    bad = spark.read.parquet(replace_table(fact.where(negative).distinct(), root, "fact_transactions_rejected"))
    good = spark.read.parquet(replace_table(fact.where(~negative).distinct(), root, "fact_transactions"))
    quarantined = bad.count()
    return RepairedFact(good, bad, fact.count() - good.count() - quarantined, quarantined)


def publish_marts(
    fact: DataFrame, clients: DataFrame, products: DataFrame, root: str, start=MART_START, end=MART_END, client_id: int | None = None
) -> Refresh:
    """Replace both marts at once: readers of ``published_mart`` see the new pair or the old one."""
    version = new_version_path(root, "business_marts")
    build = build_business_mart(fact, clients, products, version, start, end, client_id)
    kpi_path = replace_table(monthly_kpis(build.mart, ["client_name"]), version, "mart_kpi_summary")
    spark = fact.sparkSession
    mark_committed(spark, version)
    return Refresh(fact=fact, mart=build.mart, kpis=spark.read.parquet(kpi_path))


def published_mart(spark: SparkSession, root: str, mart: str) -> DataFrame | None:
    """``mart_business_performance`` or ``mart_kpi_summary`` as last published under ``root``."""
    version = current_version(spark, root, "business_marts")
    return None if version is None else read_current(spark, version, mart)


def repaired_mart_refresh(
    spark: SparkSession, data_dir: str, root: str, upsert_start=UPSERT_START, start=MART_START, end=MART_END, client_id: int | None = None
) -> Refresh:
    """Upsert, repair, check and publish: the daily refresh on data that the gate would otherwise stop.

    Raises ``QualityGateFailed`` when the repaired fact still doesn't pass; both
    marts then stay as they were.
    """
    staged = stage_source(read_table(spark, data_dir, "source_transactions"), root, upsert_start)
    upserted, _ = upsert_fact(read_table(spark, data_dir, "fact_transactions"), staged, root)
    repaired = repair_fact(upserted, root)
    log.info("repaired fact: %d surplus copies removed, %d rows quarantined", repaired.copies_removed, repaired.rows_quarantined)
    check = check_table(repaired.fact, "fact_transactions", as_of=AS_OF)
    enforce_gate(check.report_row)
    clients, products = (read_table(spark, data_dir, t) for t in ("dim_clients", "dim_products"))
    refresh = publish_marts(repaired.fact, clients, products, root, start, end, client_id)
    refresh.report = check.report
    return refresh


def repaired_mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly KPIs after repairing the upserted fact and refreshing both marts."""
    return repaired_mart_refresh(spark, data_dir, run_folder(spark, "refresh")).kpis


# ---------------------------------------------------------------- restatement

#: Published figures whose change restates a client month, and their names in the report.
RESTATED_FIGURES = {"total_revenue": "revenue", "total_profit": "profit", "total_orders": "orders", "completed_orders": "completed_orders"}


def restated_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Client months that only one version of the KPI summary has, or whose figures differ.

    NULL is a client name of its own. Each month is one row in either version, so
    a single grouping brings the two together.
    """
    figures = F.struct(*[F.col(c).alias(name) for c, name in RESTATED_FIGURES.items()])
    key = ["client_name", "year", "month"]
    none = F.lit(None)
    versions = old.select(*key, figures.alias("old"), none.alias("new")).unionByName(new.select(*key, none.alias("old"), figures.alias("new")))
    months = versions.groupBy(*key).agg(*[F.first(v, ignorenulls=True).alias(v) for v in ("old", "new")])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    before, after = (F.coalesce(f"{v}.revenue", F.lit(0).cast("decimal(28,2)")) for v in ("old", "new"))
    pairs = [F.col(f"{v}.{name}").alias(f"{v}_{name}") for name in RESTATED_FIGURES.values() for v in ("old", "new")]
    return months.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *key, change.alias("change"), *pairs[:2], (after - before).cast("decimal(29,2)").alias("revenue_change"), *pairs[2:]
    )


def restate_published_marts(spark: SparkSession, data_dir: str, root: str, upsert_start=UPSERT_START) -> DataFrame:
    """Refresh the marts published under ``root`` and return the client months whose figures changed.

    When nothing is published yet, the repaired fact is published first. A
    refresh that fails leaves the published version in place. The replaced
    version goes once the report is written, if this program wrote it.
    """
    if current_version(spark, root, "business_marts") is None:
        fact, clients, products = (read_table(spark, data_dir, t) for t in ("fact_transactions", "dim_clients", "dim_products"))
        publish_marts(repair_fact(fact, f"{root}/first_publication").fact, clients, products, root)
    published = published_mart(spark, root, "mart_kpi_summary")
    refresh = repaired_mart_refresh(spark, data_dir, root, upsert_start)
    report = replace_table(restated_months(published, refresh.kpis), root, "mart_restatements")
    remove_superseded(spark, root, "business_marts")
    return spark.read.parquet(report)


def mart_restatement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the refresh with recent source rows changes in the monthly KPIs that report users have seen."""
    return restate_published_marts(spark, data_dir, run_folder(spark, "restatement"))
