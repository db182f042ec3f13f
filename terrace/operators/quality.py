"""Data-quality checks: NULL profile, duplicates, negative revenue, dates, freshness.

The summary checks share one scan: rows are grouped by all of their columns
with a count (each task pre-combines its copies before the shuffle), and one
aggregate over those groups, weighted by the count, yields total rows,
distinct rows, negative revenue and future dates together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.columns import as_date

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("negative_rows", T.LongType()),
        T.StructField("future_rows", T.LongType()),
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityGateFailed(RuntimeError):
    """Raised when a table has whole-row duplicates or negative revenue."""

    def __init__(self, message: str, verdict: DataFrame | None = None):
        super().__init__(message)
        self.verdict = verdict


def null_profile(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column, same names and order.

    NaN, empty strings and sentinel values are values, not NULL.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def _has(df: DataFrame, column: str | None) -> bool:
    return column is not None and column in df.columns


def summary_counts(
    df: DataFrame,
    as_of,
    group_by: Sequence[str] = (),
    revenue: str = "revenue",
    date_column: str = "transaction_date",
    with_details: bool = False,
) -> DataFrame:
    """Total, duplicate, negative-revenue and future-dated rows, optionally per group.

    ``negative_rows`` is NULL when the table has no ``revenue`` column and
    ``future_rows`` NULL when it has no ``date_column``.  Duplicates are counted
    within each group: total rows minus distinct whole rows, NULLs equal.

    ``with_details`` adds, from the same aggregate, the NULL count of every
    column (``null_<column>``), the range of ``date_column`` (``min_date``,
    ``max_date``) and the latest ``load_date`` (``latest_load_date``).
    """
    group_by = list(group_by)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")
    if _has(df, revenue):
        negative = F.coalesce(F.sum(F.when(F.col(revenue) < 0, n).otherwise(0)), F.lit(0)).cast("bigint")
    else:
        negative = F.lit(None).cast("bigint")
    if _has(df, date_column):
        as_of_lit = F.lit(as_date(as_of))
        future = F.coalesce(F.sum(F.when(F.col(date_column) > as_of_lit, n).otherwise(0)), F.lit(0)).cast("bigint")
    else:
        future = F.lit(None).cast("bigint")
    total = F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    details = []
    if with_details:
        details = [
            F.coalesce(F.sum(F.when(F.col(c).isNull(), n).otherwise(0)), F.lit(0)).cast("bigint").alias(f"null_{c}")
            for c in df.columns
        ]
        if _has(df, date_column):
            details += [F.min(date_column).alias("min_date"), F.max(date_column).alias("max_date")]
        if _has(df, "load_date"):
            details.append(F.max("load_date").alias("latest_load_date"))
    aggregated = copies.groupBy(*group_by).agg(
        total.alias("total_rows"),
        (total - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        negative.alias("negative_rows"),
        future.alias("future_rows"),
        *details,
    )
    return aggregated.withColumn(
        "passed", ~((F.col("duplicate_rows") > 0) | (F.coalesce(F.col("negative_rows"), F.lit(0)) > 0))
    )


def quality_report(
    df: DataFrame,
    table_name: str,
    load_date,
    as_of,
    now: dt.datetime,
    revenue: str = "revenue",
    date_column: str = "transaction_date",
) -> DataFrame:
    """One-row summary of a whole table: rows, duplicates, negatives, future dates, verdict.

    ``load_date`` is a label only: the whole table is checked.  An empty table
    passes with zero counts.
    """
    counts = summary_counts(df, as_of, (), revenue, date_column)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(as_date(load_date)).alias("load_date"),
        "total_rows",
        "duplicate_rows",
        "negative_rows",
        "future_rows",
        F.lit(now).cast("timestamp").alias("checked_at"),
        "passed",
    )


def quality_report_by(df: DataFrame, group_by: Sequence[str], as_of) -> DataFrame:
    """The quality counts and verdict computed separately for each group (e.g. load date)."""
    return summary_counts(df, as_of, group_by).select(
        *group_by, "total_rows", "duplicate_rows", "negative_rows", "future_rows", "passed"
    )


def date_range(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Earliest and latest non-NULL value of ``column`` and the number of NULLs."""
    return df.agg(
        F.min(column).alias("min_date"),
        F.max(column).alias("max_date"),
        F.count_if(F.col(column).isNull()).alias("null_dates"),
    )


def freshness(df: DataFrame, column: str = "load_date") -> DataFrame:
    """Latest non-NULL ``column`` value and how many rows carry it (no threshold)."""
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.max(column).alias("latest_load_date"), F.coalesce(F.max_by("n", column), F.lit(0)).alias("rows_on_latest"))


def gate_verdict(report: DataFrame) -> DataFrame:
    """The part of a quality report the gate acts on."""
    return report.select("table_name", "duplicate_rows", "negative_rows", "passed")


def enforce_gate(verdict_row) -> None:
    """Raise ``QualityGateFailed`` naming the failed checks when the verdict did not pass."""
    if verdict_row["passed"]:
        return
    failed = []
    if (verdict_row["duplicate_rows"] or 0) > 0:
        failed.append(f"{verdict_row['duplicate_rows']} duplicate rows")
    if (verdict_row["negative_rows"] or 0) > 0:
        failed.append(f"{verdict_row['negative_rows']} rows with negative revenue")
    raise QualityGateFailed(f"quality gate failed for {verdict_row['table_name']}: " + ", ".join(failed))


def approx_distinct(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    rsd: float = 0.02,
    exact_below: int = 1000,
    name: str = "approx_distinct",
    extra_aggs: Sequence = (),
) -> DataFrame:
    """Approximate distinct non-NULL values of ``column`` per group, exact for small counts.

    One pass estimates every group with HyperLogLog++ (``approx_count_distinct``
    with relative standard deviation ``rsd``).  Groups estimated below
    ``exact_below`` are recounted exactly; the recount only reads rows of those
    groups, whose few distinct values keep its shuffle of (group, value) pairs
    small.  ``extra_aggs`` are computed in the same first pass.
    """
    group_by = list(group_by)
    extra_aggs = list(extra_aggs)
    estimates = df.groupBy(*group_by).agg(
        F.approx_count_distinct(F.col(column), rsd).cast("bigint").alias(name), *extra_aggs
    )
    extra_names = [c for c in estimates.columns if c not in group_by and c != name]
    small = estimates.filter(F.col(name) < exact_below).select(*group_by)
    cond = [df[g].eqNullSafe(small[g]) for g in group_by]
    exact = (
        df.join(small, cond, "left_semi")
        .groupBy(*group_by)
        .agg(F.count_distinct(F.col(column)).cast("bigint").alias("_exact"))
    )
    cond = [estimates[g].eqNullSafe(exact[g]) for g in group_by]
    return estimates.join(exact, cond, "left").select(
        *[estimates[g] for g in group_by],
        F.coalesce(exact["_exact"], estimates[name]).alias(name),
        *[estimates[c] for c in extra_names],
    )


def approx_profile(df: DataFrame, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """Per column: exact NULL count and approximate distinct count of non-NULL values.

    One pass computes every NULL count and HyperLogLog++ estimate.  Columns
    estimated below ``exact_below`` distinct values are recounted exactly in a
    second pass over only those columns, so small counts are exact.  Only the
    one-row estimate reaches the driver.
    """
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{i}"))
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"est_{i}"))
    estimate = df.agg(*aggs).first()
    small = [i for i, _ in enumerate(cols) if estimate[f"est_{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(cols[i])).alias(f"exact_{i}") for i in small]).first()
        exact = {i: row[f"exact_{i}"] for i in small}
    rows = [(c, int(estimate[f"null_{i}"]), int(exact.get(i, estimate[f"est_{i}"]))) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column_name string, null_count bigint, approx_distinct bigint")


def validate_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Compare a table with its expected schema, before it replaces or merges into Silver.

    One row per column that is missing, unexpected or of another type.  For a
    column of another type, ``failed_values`` counts the non-NULL values that
    would not survive a cast to the expected type (one pass computes every
    count); it is NULL for missing and unexpected columns.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    issues = []
    for name, dtype in wanted.items():
        if name not in actual:
            issues.append((name, dtype.simpleString(), None, "missing"))
        elif actual[name] != dtype:
            issues.append((name, dtype.simpleString(), actual[name].simpleString(), "retyped"))
    for name, dtype in actual.items():
        if name not in wanted:
            issues.append((name, None, dtype.simpleString(), "unexpected"))
    retyped = [(name, wanted[name]) for name, _, _, issue in issues if issue == "retyped"]
    failed = {}
    if retyped:
        row = df.agg(
            *[
                F.count_if(F.col(name).isNotNull() & F.col(name).try_cast(dtype).isNull()).alias(f"f{i}")
                for i, (name, dtype) in enumerate(retyped)
            ]
        ).first()
        failed = {name: row[f"f{i}"] for i, (name, _) in enumerate(retyped)}
    rows = [(name, exp, act, issue, failed.get(name)) for name, exp, act, issue in issues]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, issue string, failed_values bigint"
    )
