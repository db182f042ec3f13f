"""One parameterised daily load applied to every table of the load specs.

Each spec row names a table, its load type (full or incremental), merge keys,
the column of its incremental window, whether it has a Gold table, and its
source system.  For each table the job extracts the day's batch to the raw
layer, loads Silver (and Gold where configured) and appends a run-log row.
A table that fails (because its source or its Gold transform is missing, for
example) is logged ``FAILED`` and the job carries on with the next table.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from terrace.plans.medallion import (
    ACCOUNT_COLUMNS,
    ACCOUNT_TABLE,
    EXAMPLE_LOAD_DATE,
    TableLoad,
    gold_accounts,
    new_layers,
    run_medallion,
)
from terrace.sinks.runlog import RUN_LOG_SCHEMA, append_run, run_log_row
from terrace.sinks.tables import path_exists
from terrace.sources.extract import extract_full, extract_window
from terrace.sources.tables import read_table

log = logging.getLogger(__name__)

# Gold transforms by table; a table whose spec asks for Gold fails without one.
GOLD_TRANSFORMS = {ACCOUNT_TABLE: gold_accounts}
# Silver copies that exist before the first incremental batch.
SEED_SILVER = {ACCOUNT_TABLE: "accounts_silver"}
# Columns that belong to the extract, not to the source row.
EXTRACT_ONLY_COLUMNS = {ACCOUNT_TABLE: ("load_date",)}


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if not path_exists(spark, f"{data_dir.rstrip('/')}/{table}.parquet"):
        raise FileNotFoundError(f"no source data for table {table}")
    df = read_table(spark, data_dir, table)
    drop = EXTRACT_ONLY_COLUMNS.get(table, ())
    if table == ACCOUNT_TABLE:
        return df.select(*ACCOUNT_COLUMNS)
    return df.drop(*drop)


def load_all_tables(spark: SparkSession, data_dir: str, specs: DataFrame, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Run the daily load of every spec row for ``load_date``; returns the run-log rows.

    The spec table is small and fixed (one row per table), so it is collected
    to drive one Spark job per table.
    """
    layers = new_layers(spark, "multi_table")
    day = load_date if isinstance(load_date, dt.date) else dt.date.fromisoformat(str(load_date))
    start = dt.datetime(day.year, day.month, day.day)
    now = dt.datetime.now(dt.timezone.utc)
    rows = []
    for spec in specs.orderBy("table_name").collect():
        table, load_type = spec["table_name"], spec["load_type"]
        seed_name = SEED_SILVER.get(table)
        load = TableLoad(
            table,
            keys=list(spec["key_columns"] or []),
            recency=[spec["window_column"]] if spec["window_column"] else [],
            source_system=spec["source_system"],
            seed_silver=read_table(spark, data_dir, seed_name) if seed_name else None,
            gold=GOLD_TRANSFORMS.get(table) if spec["has_gold"] else None,
        )
        try:
            if spec["has_gold"] and load.gold is None:
                raise LookupError(f"table {table} is to have a Gold table, but no Gold transform is known for it")
            source = _source(spark, data_dir, table)
            if load_type == "full_load":
                extract_full(source, layers.raw, table, day)
            else:
                extract_window(source, layers.raw, table, spec["window_column"], start, start + dt.timedelta(days=1))
        except Exception as err:
            log.error("load of %s failed before Silver: %s", table, err)
            rows.append(append_run(spark, layers.run_log, table, day, "FAILED", now, load_type))
            continue
        try:
            rows.append(run_medallion(spark, layers, load, day, load_type, now))
        except Exception as err:
            # run_medallion has logged the FAILED row; the job goes on with the next table.
            log.error("load of %s failed: %s", table, err)
            failed = run_log_row(table, day, "FAILED", now, load_type)
            rows.append(spark.createDataFrame([failed], RUN_LOG_SCHEMA))
    if not rows:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return reduce(DataFrame.unionByName, rows)


def multi_table_daily_load_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """The parameterised daily load of every table in ``table_specs``."""
    return load_all_tables(spark, data_dir, read_table(spark, data_dir, "table_specs"), load_date)
