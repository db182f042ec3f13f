"""Raw -> Silver -> Gold loads of the account table and the jobs around them.

Layout under a run's shared folder::

    raw/{full_load|incremental}/{table}/load_date=YYYY-MM-DD/   dated raw batches
    silver/{table}/v.../                                        versioned Silver
    gold/{table}_gold/v.../                                     versioned Gold
    run_log/                                                    append-only log
    catalog/                                                    database folders

Silver is stamped with four audit columns; a full load replaces its rows and
schema, an incremental load merges on the table's keys (or creates Silver
from the first batch).  Gold is rebuilt in full from Silver.  Every daily run
appends one run-log row, ``SUCCESS`` or ``FAILED`` (the error is re-raised
after logging).
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.columns import as_date, date_parts, full_name, ntz_literal, profit, profit_margin_pct
from terrace.operators.clean import (
    AUDIT_COLUMNS,
    add_audit_columns,
    counted,
    drop_audit_columns,
    filter_active,
    keep_greatest_per_key,
)
from terrace.session import run_folder
from terrace.sinks.merge import merge_table
from terrace.sinks.runlog import LOAD_TYPES, RUN_LOG_SCHEMA, append_run
from terrace.sinks.tables import (
    list_children,
    current_version,
    path_exists,
    raw_partitions_write,
    register_table,
    replace_table,
)
from terrace.sources.tables import raw_partition_path, raw_partition_scan, read_table

log = logging.getLogger(__name__)

ACCOUNT_TABLE = "account_changes"
# The eight columns of the source account table.
ACCOUNT_COLUMNS = (
    "id",
    "first_name",
    "last_name",
    "is_active",
    "transaction_date",
    "revenue",
    "cost",
    "last_updated_date",
)
GOLD_EXTRA_COLUMNS = ("full_name", "year", "month", "quarter", "profit", "profit_margin_pct")
SOURCE_SYSTEM = "Oracle"
# Load date of the single-day examples and the calendar of daily account loads.
EXAMPLE_LOAD_DATE = dt.date(2024, 1, 15)
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2024, 3, 31)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class Layers:
    """Folders of one warehouse: raw, Silver, Gold, run log and catalog."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    def catalog(self, database: str) -> str:
        return f"{self.root}/catalog/{database}.db"


def new_layers(spark: SparkSession, job: str) -> Layers:
    return Layers(run_folder(spark, job))


@dataclass
class TableLoad:
    """How one table is loaded: merge keys, winner order, seed Silver and Gold transform."""

    table: str
    keys: Sequence[str] = ()
    recency: Sequence[str] = ()
    source_system: str = SOURCE_SYSTEM
    seed_silver: DataFrame | None = None
    gold: Callable[[DataFrame], DataFrame] | None = None
    counts: dict = field(default_factory=dict)


# ---------------------------------------------------------------- Gold transform


def gold_accounts(silver: DataFrame) -> DataFrame:
    """Active Silver rows with full name, calendar parts, profit and margin; audit columns dropped."""
    active = filter_active(silver)
    parts = date_parts("transaction_date")
    enriched = active.withColumns(
        {
            "full_name": full_name(),
            "year": parts["year"],
            "month": parts["month"],
            "quarter": parts["quarter"],
            "profit": profit(),
            "profit_margin_pct": profit_margin_pct(),
        }
    )
    return drop_audit_columns(enriched).select(*ACCOUNT_COLUMNS, *GOLD_EXTRA_COLUMNS)


# ---------------------------------------------------------------- raw landing


def land_raw_batches(changes: DataFrame, layers: Layers, table: str = ACCOUNT_TABLE, dates=None) -> str:
    """Land change rows in the incremental folder of their ``load_date``.

    With ``dates``, only those days are landed, and a day without changes
    still gets an empty batch folder, as an extract that found nothing would.
    """
    if dates is None:
        return raw_partitions_write(changes, layers.raw, "incremental", table, "load_date")
    wanted = [as_date(d) for d in dates]
    if not wanted:
        return f"{layers.raw}/incremental/{table}"
    path = raw_partitions_write(
        changes.filter(F.col("load_date").isin(wanted)), layers.raw, "incremental", table, "load_date"
    )
    spark = changes.sparkSession
    for d in wanted:
        folder = raw_partition_path(layers.raw, "incremental", table, d)
        if not path_exists(spark, folder):
            changes.drop("load_date").limit(0).write.mode("overwrite").parquet(folder)
    return path


def account_load(spark: SparkSession, data_dir: str, with_seed: bool = True) -> TableLoad:
    seed = read_table(spark, data_dir, "accounts_silver") if with_seed else None
    return TableLoad(ACCOUNT_TABLE, keys=["id"], recency=["last_updated_date"], seed_silver=seed, gold=gold_accounts)


# ---------------------------------------------------------------- Silver and Gold


def load_to_silver(
    spark: SparkSession,
    layers: Layers,
    spec: TableLoad,
    load_date,
    load_type: str,
    now: dt.datetime,
    register: bool = True,
) -> DataFrame:
    """Stamp one dated raw batch and replace (full load) or merge into (incremental) Silver.

    Reads exactly one raw folder.  An incremental load with no Silver yet (and
    no seed) makes the stamped batch the Silver table, unmerged; later ones
    rewrite only the buckets that hold a changed key.
    """
    if load_type not in LOAD_TYPES:
        raise ValueError(f"unknown load type {load_type!r}")
    load_date = as_date(load_date)
    batch = raw_partition_scan(spark, layers.raw, load_type, spec.table, load_date)
    stamped = add_audit_columns(batch, load_date, spec.source_system, load_type, now)
    if load_type == "full_load":
        path = replace_table(stamped, layers.silver, spec.table)
    else:
        path = merge_table(stamped, layers.silver, spec.table, spec.keys, spec.recency, spec.seed_silver)
    if register:
        register_silver(spark, layers, spec.table, path)
    silver = spark.read.parquet(path)
    spec.counts["rows_read"] = batch.count()
    log.info(
        "silver %s: batch %s (%s) of %d rows written to %s",
        spec.table,
        load_date,
        load_type,
        spec.counts["rows_read"],
        path,
    )
    return silver


def register_silver(spark: SparkSession, layers: Layers, table: str, path: str) -> str:
    """Point ``silver.<table>`` at a Silver version."""
    return register_table(spark, "silver", table, path, database_location=layers.catalog("silver"))


def load_to_gold(spark: SparkSession, layers: Layers, spec: TableLoad, silver: DataFrame) -> DataFrame | None:
    """Rebuild Gold from Silver with the table's transform; None when it has none."""
    if spec.gold is None:
        return None
    name = f"{spec.table}_gold"
    gold, written = counted(spec.gold(silver), "rows_written")
    path = replace_table(gold, layers.gold, name)
    register_table(spark, "gold", name, path, database_location=layers.catalog("gold"))
    spec.counts["gold_rows"] = written.get["rows"]
    log.info("gold %s: %d rows written to %s", name, spec.counts["gold_rows"], path)
    return spark.read.parquet(path)


def run_medallion(
    spark: SparkSession, layers: Layers, spec: TableLoad, load_date, load_type: str, now: dt.datetime | None = None
) -> DataFrame:
    """Silver then Gold for one batch, then one run-log row; FAILED is logged and re-raised.

    A Gold failure leaves Silver updated.  Returns the appended log row.
    """
    now = now or utc_now()
    load_date = as_date(load_date)
    try:
        silver = load_to_silver(spark, layers, spec, load_date, load_type, now)
        load_to_gold(spark, layers, spec, silver)
    except Exception:
        append_run(spark, layers.run_log, spec.table, load_date, "FAILED", now, load_type)
        raise
    return append_run(spark, layers.run_log, spec.table, load_date, "SUCCESS", now, load_type)


def replay_batches(
    spark: SparkSession,
    layers: Layers,
    spec: TableLoad,
    dates: Sequence,
    now: dt.datetime,
) -> DataFrame:
    """Apply incremental batches one at a time in ascending date order; Silver is written after each.

    The Silver name is registered once, after the last batch.
    """
    silver = None
    for d in sorted(as_date(x) for x in dates):
        silver = load_to_silver(spark, layers, spec, d, "incremental", now, register=False)
    path = current_version(spark, layers.silver, spec.table)
    if path is None:
        return spec.seed_silver
    register_silver(spark, layers, spec.table, path)
    return silver


# ---------------------------------------------------------------- run-log queries


def latest_status(runs: DataFrame) -> DataFrame:
    """Per (table, date, load type): attempts, failures, last status and first/last time.

    The last status is that of the latest ``processed_at``; on a tie SUCCESS wins.
    """
    last = F.max(F.struct("processed_at", (F.col("status") == "SUCCESS").alias("ok"), "status"))
    return runs.groupBy("table_name", "load_date", "load_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        last["status"].alias("last_status"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    ).select(
        "table_name",
        "load_date",
        "load_type",
        "attempts",
        "failures",
        "last_status",
        "first_processed_at",
        "last_processed_at",
    )


def daily_candidates(specs: DataFrame, start, end, load_type: str = "incremental") -> DataFrame:
    """Every spec of ``load_type`` paired with each day from ``start`` to ``end``."""
    days = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("INTERVAL 1 DAY")))
    return specs.filter(F.col("load_type") == load_type).select("table_name", days.alias("load_date"), "load_type")


def pending_batches(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Candidates without a SUCCESS run; FAILED runs do not count as done."""
    done = runs.filter(F.col("status") == "SUCCESS").select("table_name", "load_date", "load_type").distinct()
    return candidates.join(done, ["table_name", "load_date", "load_type"], "left_anti")


def days_to_rerun(runs: DataFrame, table: str, load_type: str, start, end) -> DataFrame:
    """Days whose latest logged status is FAILED (ties: SUCCESS counts) or that never ran."""
    days = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("INTERVAL 1 DAY")))
    calendar = runs.sparkSession.range(1).select(days.alias("load_date"))
    status = latest_status(runs.filter((F.col("table_name") == table) & (F.col("load_type") == load_type)))
    ok = status.filter(F.col("last_status") == "SUCCESS").select("load_date")
    return calendar.join(ok, "load_date", "left_anti")


# ---------------------------------------------------------------- jobs


def silver_full_load_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Full load of one dated raw batch of account changes into Silver."""
    layers = new_layers(spark, "medallion")
    changes = read_table(spark, data_dir, ACCOUNT_TABLE)
    raw = changes.filter(F.col("load_date") == F.lit(as_date(load_date)))
    raw_partitions_write(raw, layers.raw, "full_load", ACCOUNT_TABLE, "load_date")
    spec = account_load(spark, data_dir, with_seed=False)
    return load_to_silver(spark, layers, spec, load_date, "full_load", utc_now())


def silver_incremental_merge_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Merge one dated raw batch of account changes into the current Silver on id."""
    layers = new_layers(spark, "medallion")
    land_raw_batches(read_table(spark, data_dir, ACCOUNT_TABLE), layers, dates=[load_date])
    return load_to_silver(spark, layers, account_load(spark, data_dir), load_date, "incremental", utc_now())


def gold_accounts_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from the current Silver account table."""
    layers = new_layers(spark, "medallion")
    spec = account_load(spark, data_dir)
    return load_to_gold(spark, layers, spec, spec.seed_silver)


def medallion_daily_run_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """One daily incremental run for the account table; returns its run-log row."""
    layers = new_layers(spark, "medallion")
    land_raw_batches(read_table(spark, data_dir, ACCOUNT_TABLE), layers, dates=[load_date])
    return run_medallion(spark, layers, account_load(spark, data_dir), load_date, "incremental")


def medallion_replay_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every daily batch of account changes to Silver in load-date order."""
    layers = new_layers(spark, "medallion")
    changes = read_table(spark, data_dir, ACCOUNT_TABLE)
    land_raw_batches(changes, layers)
    days = [r[0] for r in changes.select("load_date").where("load_date is not null").distinct().collect()]
    return replay_batches(spark, layers, account_load(spark, data_dir), days, utc_now())


def catch_up(spark: SparkSession, layers: Layers, spec: TableLoad, changes: DataFrame, now: dt.datetime) -> str:
    """Merge the batches of many load dates into Silver at once; returns what to read.

    The outcome is that of daily merges in date order: the last batch that holds
    a key decides, and within it the latest row.
    """
    landed = changes.withColumnRenamed("load_date", "_landed")
    stamped = add_audit_columns(landed, CALENDAR_START, spec.source_system, "incremental", now).withColumn("load_date", F.col("_landed"))
    return merge_table(stamped.drop("_landed"), layers.silver, spec.table, spec.keys, ["load_date", *spec.recency], spec.seed_silver)


def run_days(spark: SparkSession, layers: Layers, spec: TableLoad, days: Sequence[dt.date]) -> DataFrame:
    """Daily incremental runs in the given order: the run-log row and table sizes after each day.

    A failing day is logged FAILED and ends the job.
    """
    rows = []
    for day in days:
        started = time.monotonic()
        run = run_medallion(spark, layers, spec, day, "incremental").first()
        silver = spark.read.parquet(current_version(spark, layers.silver, spec.table))
        rows.append((*run, spec.counts["rows_read"], silver.count(), spec.counts.get("gold_rows")))
        log.info("%s of %s took %.1f s", spec.table, day, time.monotonic() - started)
    sizes = [T.StructField(c, T.LongType()) for c in ("rows_read", "silver_rows", "gold_rows")]
    return spark.createDataFrame(rows, T.StructType([*RUN_LOG_SCHEMA.fields, *sizes]))


def incremental_load_30_days_job(spark: SparkSession, data_dir: str, n_days: int = 30) -> DataFrame:
    """The last thirty daily account loads, one after the other, on a Silver that all earlier ones have reached."""
    layers, spec = new_layers(spark, "medallion"), account_load(spark, data_dir)
    changes = read_table(spark, data_dir, ACCOUNT_TABLE)
    last = changes.agg(F.max("load_date")).first()[0]
    if last is None:
        return run_days(spark, layers, spec, [])
    days = [last - dt.timedelta(days=n) for n in reversed(range(n_days))]
    catch_up(spark, layers, spec, changes.where(F.col("load_date") < F.lit(days[0])), utc_now())
    land_raw_batches(changes, layers, dates=days)
    return run_days(spark, layers, spec, days)


def medallion_rerun_failed_days_job(
    spark: SparkSession, data_dir: str, start=CALENDAR_START, end=CALENDAR_END
) -> DataFrame:
    """Rerun, oldest first, the account days whose last logged run FAILED or that never ran."""
    layers = new_layers(spark, "medallion")
    runs = read_table(spark, data_dir, "load_runs")
    dates = [r[0] for r in days_to_rerun(runs, ACCOUNT_TABLE, "incremental", start, end).orderBy("load_date").collect()]
    changes = read_table(spark, data_dir, ACCOUNT_TABLE)
    land_raw_batches(changes, layers, dates=dates)
    spec = account_load(spark, data_dir)
    rows = []
    for d in dates:
        rows.append(run_medallion(spark, layers, spec, d, "incremental"))
    if not rows:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return reduce(DataFrame.unionByName, rows)


def load_status_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status and attempt counts per table, date and load type of the run log."""
    return latest_status(read_table(spark, data_dir, "load_runs"))


def pending_load_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental (table, day) batches of Q1 2024 without a successful run."""
    candidates = daily_candidates(read_table(spark, data_dir, "table_specs"), CALENDAR_START, CALENDAR_END)
    return pending_batches(candidates, read_table(spark, data_dir, "load_runs"))


def late_change_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that landed after the day following their change date, with days late."""
    changes = read_table(spark, data_dir, ACCOUNT_TABLE)
    due = F.date_add(F.to_date("last_updated_date"), 1)
    late = changes.filter(F.col("last_updated_date").isNotNull() & (F.col("load_date") > due))
    return late.select("id", "last_updated_date", "load_date", F.datediff("load_date", due).alias("days_late"))


def reconcile(source: DataFrame, silver: DataFrame) -> DataFrame:
    """Multiset comparison of whole rows (NULLs equal), in one shuffle.

    Returns source_rows, silver_rows, only_in_source, only_in_silver, matched.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_src"), F.lit(0).alias("_dst")).unionByName(
        silver.select(*cols, F.lit(0).alias("_src"), F.lit(1).alias("_dst"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_src").alias("s"), F.sum("_dst").alias("t"))
    return per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce(F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_source"),
        F.coalesce(F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_silver"),
        F.coalesce(F.sum(F.least("s", "t")), F.lit(0)).cast("bigint").alias("matched"),
    )


def raw_silver_reconciliation_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Check that the full-loaded Silver of one day holds exactly that raw batch."""
    silver = silver_full_load_job(spark, data_dir, load_date)
    changes = read_table(spark, data_dir, ACCOUNT_TABLE)
    source = changes.filter(F.col("load_date") == F.lit(as_date(load_date))).select(*ACCOUNT_COLUMNS)
    return reconcile(source, drop_audit_columns(silver).select(*ACCOUNT_COLUMNS))


def account_state_as_of_job(spark: SparkSession, data_dir: str, as_of=dt.datetime(2024, 2, 15)) -> DataFrame:
    """State of every account as of an instant, from Silver and the change extracts."""
    cutoff = ntz_literal(as_of)
    silver = read_table(spark, data_dir, "accounts_silver").select(*ACCOUNT_COLUMNS)
    changes = read_table(spark, data_dir, ACCOUNT_TABLE).select(*ACCOUNT_COLUMNS)
    candidates = silver.unionByName(changes).filter(F.col("last_updated_date") < cutoff)
    return keep_greatest_per_key(candidates, ["id"], first=["last_updated_date"])


def account_monthly_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accounts, rows, revenue, profit and mean margin from the Gold account rows."""
    gold = gold_accounts(read_table(spark, data_dir, "accounts_silver"))
    return gold.groupBy("year", "month", "quarter").agg(
        F.count_distinct("id").alias("accounts"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit_margin_pct").alias("avg_margin_pct"),
    )


def register_layer_views_job(spark: SparkSession, data_dir: str, load_date=EXAMPLE_LOAD_DATE) -> DataFrame:
    """Run one daily load, then list the registered Silver and Gold names with their row counts.

    The counts are read through the registered names, proving they resolve.
    """
    layers = new_layers(spark, "medallion")
    land_raw_batches(read_table(spark, data_dir, ACCOUNT_TABLE), layers, dates=[load_date])
    run_medallion(spark, layers, account_load(spark, data_dir), load_date, "incremental")
    names = [("silver", ACCOUNT_TABLE), ("gold", f"{ACCOUNT_TABLE}_gold")]
    parts = [
        spark.table(f"`{db}`.`{name}`").agg(
            F.lit(db).alias("database"), F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows")
        )
        for db, name in names
    ]
    return parts[0].unionByName(parts[1])


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, dropped or retyped between successive dated batches under a raw ``folder``.

    Compares the Parquet schema of each ``load_date=`` folder with that of the
    date before.  Only file footers are read.
    """
    base = folder.rstrip("/")
    folders = sorted(n for n in list_children(spark, base) if re.fullmatch(r"load_date=\d{4}-\d\d-\d\d", n))
    rows = []
    previous = None
    for folder in folders:
        day = folder.split("=", 1)[1]
        types = {f.name: f.dataType.simpleString() for f in spark.read.parquet(f"{base}/{folder}").schema.fields}
        if previous is not None:
            prev_day, prev_types = previous
            for name in sorted(set(types) | set(prev_types)):
                old, new = prev_types.get(name), types.get(name)
                if old == new:
                    continue
                change = "added" if old is None else "dropped" if new is None else "retyped"
                rows.append((day, prev_day, name, change, old, new))
        previous = (day, types)
    schema = (
        "load_date string, previous_load_date string, column_name string, change string, "
        "old_type string, new_type string"
    )
    return spark.createDataFrame(rows, schema).select(
        F.to_date("load_date").alias("load_date"),
        F.to_date("previous_load_date").alias("previous_load_date"),
        "column_name",
        "change",
        "old_type",
        "new_type",
    )
