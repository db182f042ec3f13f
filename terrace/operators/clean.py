"""Filters, deduplication, audit columns and row counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from terrace.functions.columns import as_date

AUDIT_COLUMNS = ("load_date", "load_timestamp", "source_system", "load_type")


# ---------------------------------------------------------------- filters


def filter_date_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= column <= end``; an empty bound is unbounded; NULL drops.

    Bounds are compared as typed literals so the predicate reaches the Parquet
    scan.  On a timestamp column a date bound means midnight, so the end day is
    excluded after 00:00.
    """
    cond = F.col(column).isNotNull()
    if start not in (None, ""):
        cond = cond & (F.col(column) >= F.lit(as_date(start)))
    if end not in (None, ""):
        cond = cond & (F.col(column) <= F.lit(as_date(end)))
    return df.filter(cond)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL; NaN is not NULL and survives."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL or NaN."""
    return df.dropna(subset=list(columns))


def filter_active(df: DataFrame, column: str = "is_active") -> DataFrame:
    """Keep rows whose flag is true; false and NULL drop."""
    return df.filter(F.col(column).cast("boolean") == F.lit(True))


# ---------------------------------------------------------------- deduplication


def keep_greatest_per_key(df: DataFrame, keys: Sequence[str], first: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest by ``first`` then the remaining columns in table order.

    NULL sorts lowest in every position and NULL keys form one group.  The
    winner is ``row_number() == 1`` over the key; Spark plans this as a
    window group limit that keeps each task's best row per key *before* the
    shuffle, so a key holding a large share of the rows never reaches one
    task whole.
    """
    keys = list(keys)
    first = list(first)
    rest = [c for c in df.columns if c not in keys and c not in first]
    order = [F.col(c).desc_nulls_last() for c in first + rest]
    return _first_in_order(df, keys, order)


def latest_per_key(df: DataFrame, keys: Sequence[str], recency: str) -> DataFrame:
    """One row per key with the latest ``recency`` value; ties go to the greatest remaining columns."""
    return keep_greatest_per_key(df, keys, first=[recency])


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the one with the lowest ``order_by`` value (first in the file)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    order = [F.col(order_by).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return _first_in_order(df, keys, order)


def _first_in_order(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


# ---------------------------------------------------------------- audit columns


def add_audit_columns(
    df: DataFrame, load_date, source_system: str, load_type: str, load_timestamp: dt.datetime
) -> DataFrame:
    """Stamp the four audit columns at the end, replacing columns of the same name."""
    base = df.drop(*[c for c in AUDIT_COLUMNS if c in df.columns])
    return base.withColumns(
        {
            "load_date": F.lit(as_date(load_date)),
            "load_timestamp": F.lit(load_timestamp).cast("timestamp"),
            "source_system": F.lit(source_system),
            "load_type": F.lit(load_type),
        }
    )


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Remove the four audit columns."""
    return df.drop(*AUDIT_COLUMNS)


# ---------------------------------------------------------------- counts and previews


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by whatever action runs the plan."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
