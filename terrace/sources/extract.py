"""Extract jobs: copy source tables into the dated raw layer.

* full extracts copy every row and column under ``full_load/{table}/load_date=D``;
* windowed extracts copy the rows changed in a half-open window
  ``[start, end)`` under ``incremental/{table}/load_date=<start date>``;
* ``since`` extracts select rows loaded on or after a date;
* a tumbling backfill assigns every change to exactly one gap-free window and
  lands each window in its own dated folder in one job.

Windows compare bare columns with typed literals, so the predicate reaches the
source scan (Parquet or JDBC).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import ntz_literal
from terrace.sinks.tables import raw_partition_write, raw_partitions_write


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _ntz_literal(value, like: str):
    """A literal of the same timestamp flavour as the column type ``like``."""
    if like == "timestamp_ntz":
        return ntz_literal(_ts(value))
    return F.lit(_ts(value))


def change_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``; NULL stamps never match."""
    kind = df.schema[column].dataType.simpleString()
    if kind == "date":
        lo, hi = F.lit(_ts(start).date()), F.lit(_ts(end).date())
    else:
        lo, hi = _ntz_literal(start, kind), _ntz_literal(end, kind)
    return df.filter((F.col(column) >= lo) & (F.col(column) < hi))


def since(df: DataFrame, column: str, start) -> DataFrame:
    """Rows with ``column >= start``, no upper bound; NULL never qualifies."""
    return df.filter(F.col(column) >= F.lit(_ts(start).date()))


def extract_full(source: DataFrame, raw_root: str, table: str, load_date) -> str:
    """Copy every row and column of ``source`` to its full-load folder for ``load_date``."""
    return raw_partition_write(source, raw_root, "full_load", table, _ts(load_date).date())


def extract_window(source: DataFrame, raw_root: str, table: str, column: str, start, end) -> str:
    """Land the rows changed in ``[start, end)`` in the incremental folder of the start date."""
    return raw_partition_write(change_window(source, column, start, end), raw_root, "incremental", table, _ts(start).date())


def tumbling_windows(df: DataFrame, column: str, origin, size_days: int = 1) -> DataFrame:
    """Add ``window_start``/``window_end`` of the gap-free window holding each change.

    Windows are ``[origin + k * size, origin + (k + 1) * size)``; rows before
    ``origin`` or with NULL stamps are dropped.  Computed with ``F.window``,
    offset so that windows start at ``origin``.
    """
    origin_ts = _ts(origin)
    size_seconds = size_days * 86_400
    epoch = dt.datetime(1970, 1, 1)
    offset = int((origin_ts - epoch).total_seconds()) % size_seconds
    kind = df.schema[column].dataType.simpleString()
    win = F.window(F.col(column), f"{size_days} days", startTime=f"{offset} seconds")
    kept = df.filter(F.col(column) >= _ntz_literal(origin_ts, kind))
    return kept.withColumn("_w", win).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def backfill_windows(
    source: DataFrame, raw_root: str, table: str, column: str, origin, size_days: int = 1
) -> str:
    """Land every change in the incremental folder of its window's start date, in one job.

    Only the dates present are replaced (dynamic partition overwrite).
    """
    windowed = tumbling_windows(source, column, origin, size_days)
    landed = windowed.withColumn("load_date", F.to_date("window_start")).drop("window_start", "window_end")
    return raw_partitions_write(landed, raw_root, "incremental", table, "load_date")
