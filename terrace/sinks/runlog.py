"""The append-only run log of daily loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("load_type", T.StringType()),
    ]
)
LOAD_TYPES = ("full_load", "incremental")
STATUSES = ("SUCCESS", "FAILED")


def run_log_row(table_name: str, load_date: dt.date, status: str, processed_at: dt.datetime, load_type: str) -> tuple:
    if status not in STATUSES:
        raise ValueError(f"unknown run status {status!r}")
    return (table_name, load_date, status, processed_at, load_type)


def append_run(
    spark: SparkSession,
    log_path: str,
    table_name: str,
    load_date: dt.date,
    status: str,
    processed_at: dt.datetime,
    load_type: str,
) -> DataFrame:
    """Append one run-log row to the Parquet log at ``log_path`` and return it."""
    row = spark.createDataFrame([run_log_row(table_name, load_date, status, processed_at, load_type)], RUN_LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(log_path)
    return row
