"""The business performance mart and the monthly KPI summaries built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import date_parts, growth_pct, is_completed, profit, profit_margin_pct
from terrace.operators.clean import filter_date_range, latest_per_key, require_not_null
from terrace.operators.joins import left_join_dimension

MART_COLUMNS = (
    "order_id",
    "client_id",
    "client_name",
    "client_segment",
    "client_region",
    "product_id",
    "product_name",
    "product_category",
    "transaction_date",
    "year",
    "month",
    "quarter",
    "revenue",
    "cost",
    "profit",
    "profit_margin_pct",
    "processing_time",
    "status",
    "is_completed",
)

CLIENT_ATTRIBUTES = ("client_name", "client_segment", "client_region")
PRODUCT_ATTRIBUTES = ("product_name", "product_category")
REQUIRED_FOR_MART = ("revenue", "transaction_date", "client_id")


def clean_fact(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Date filter, one survivor per order, then drop orders whose survivor lacks values.

    The survivor of an order is its latest ``load_date``; ties go to the greatest
    remaining columns.  Deduplication runs before the NULL filter, so an order
    whose survivor has a NULL revenue, date or client is dropped entirely.
    """
    in_range = filter_date_range(fact, "transaction_date", start, end)
    survivors = latest_per_key(in_range, ["order_id"], "load_date")
    return require_not_null(survivors, REQUIRED_FOR_MART)


def enrich(
    clean: DataFrame,
    clients: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Left-join client and product attributes and derive the mart measures."""
    joined = left_join_dimension(clean, clients, ["client_id"], CLIENT_ATTRIBUTES)
    joined = left_join_dimension(joined, products, ["product_id"], PRODUCT_ATTRIBUTES)
    return mart_projection(joined)


def mart_projection(joined: DataFrame) -> DataFrame:
    """Pick and order the 19 mart columns: 13 copied, 6 derived."""
    parts = date_parts("transaction_date")
    derived = {
        "year": parts["year"],
        "month": parts["month"],
        "quarter": parts["quarter"],
        "profit": profit(),
        "profit_margin_pct": profit_margin_pct(),
        "is_completed": is_completed(),
    }
    return joined.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in MART_COLUMNS])


def business_mart(
    fact: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    start=None,
    end=None,
    client_id: int | None = None,
) -> DataFrame:
    """Cleaned, deduplicated and enriched fact rows: the business performance mart.

    ``client_id`` optionally restricts the result to one client; the filter is
    applied after deduplication, so it selects exactly that client's mart rows.
    """
    clean = clean_fact(fact, start, end)
    if client_id is not None:
        clean = clean.filter(F.col("client_id") == F.lit(client_id))
    return enrich(clean, clients, products)


# ---------------------------------------------------------------- KPIs


def monthly_kpis(mart: DataFrame, group_by: Sequence[str] = ("client_name",)) -> DataFrame:
    """Monthly totals per group with previous-month revenue and growth.

    One row per (group, year, month, quarter).  Groups compare exactly and NULL
    is a group of its own.  ``prev_month_revenue`` is the group's previous row
    by (year, month): months without rows are skipped, not filled.
    """
    group_by = list(group_by)
    monthly = mart.groupBy(*group_by, "year", "month", "quarter").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit_margin_pct").alias("avg_margin_pct"),
        F.count("order_id").alias("total_orders"),
        F.avg("processing_time").alias("avg_processing_time"),
        F.sum("is_completed").cast("bigint").alias("completed_orders"),
    )
    return with_previous_period(monthly, "total_revenue", group_by, "prev_month_revenue", "revenue_growth_pct")


def with_previous_period(
    df: DataFrame, value: str, group_by: Sequence[str], prev_name: str, growth_name: str, exact_growth: bool = True
) -> DataFrame:
    """Add the previous row's ``value`` within each group ordered by (year, month), and growth.

    The window only sees aggregated rows (one per group and month), so its
    partitions stay small even when one group dominates the input.
    """
    w = Window.partitionBy(*group_by).orderBy("year", "month")
    prev = F.lag(value).over(w)
    out = df.withColumn(prev_name, prev)
    if exact_growth:
        growth = growth_pct(F.col(value), F.col(prev_name))
    else:
        growth = F.try_divide((F.col(value) - F.col(prev_name)) * F.lit(100.0), F.nullif(F.col(prev_name), F.lit(0)))
    return out.withColumn(growth_name, growth)
