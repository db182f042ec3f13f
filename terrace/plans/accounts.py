"""Account jobs around Silver: validation of delivered text, full history, and an audit of what Silver holds."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from terrace.operators.clean import add_audit_columns, keep_greatest_per_key
from terrace.operators.quality import validate_schema
from terrace.plans.medallion import ACCOUNT_COLUMNS, ACCOUNT_TABLE, SOURCE_SYSTEM, utc_now
from terrace.session import run_folder
from terrace.sinks.tables import replace_table
from terrace.sources.tables import read_table

log = logging.getLogger(__name__)

DELIVERED_TABLE = "account_extracts"
DELIVERY_DATE = dt.date(2024, 6, 1)
DELIVERED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in ACCOUNT_COLUMNS]
)
#: The type of each delivered column and the only form that its text may have; names may be any text.
MONEY = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
DELIVERED_FORMS = {
    "id": ("bigint", r"-?[0-9]+"),
    "is_active": ("boolean", r"(?i:true|false)"),
    "transaction_date": ("date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "revenue": ("decimal(18,2)", MONEY),
    "cost": ("decimal(18,2)", MONEY),
    "last_updated_date": ("timestamp_ntz", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"),
}


class SchemaMismatch(RuntimeError):
    """Raised when a delivery lacks an expected column or has one of another type."""


# ---------------------------------------------------------------- validation


def typed(column: str) -> Column:
    """The value of a delivered text, NULL unless the text has the expected form and the value exists."""
    kind, form = DELIVERED_FORMS[column]
    # \z, as $ would let a line end follow.
    return F.when(F.col(column).rlike(rf"\A{form}\z"), F.col(column).try_cast(kind))


def failed_columns(required: tuple[str, ...] = ("id",)) -> Column:
    """Names of the columns whose text is not valid; NULL is valid unless the column is ``required``."""
    failed = []
    for c in DELIVERED_FORMS:
        wrong = typed(c).isNull()
        failed.append(F.when(wrong if c in required else wrong & F.col(c).isNotNull(), F.lit(c)))
    return F.array_compact(F.array(*failed))


def load_validated(delivered: DataFrame, root: str, load_date=DELIVERY_DATE, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace Silver with the valid lines of ``delivered``; returns Silver and the quarantine.

    A line is in exactly one of the two tables: with typed values and audit
    columns, or whole as delivered with the names of its ``failed_columns``.
    Nothing is written when an expected column is missing or of another type.
    """
    spark = delivered.sparkSession
    issues = [r for r in validate_schema(delivered.limit(0), DELIVERED_SCHEMA).collect() if r.issue != "unexpected"]
    if issues:
        raise SchemaMismatch("; ".join(f"{r.column_name} is {r.issue}, expected {r.expected_type}" for r in issues))
    checked = delivered.withColumn("failed_columns", failed_columns())
    bad = F.size("failed_columns") > 0
    quarantine = spark.read.parquet(replace_table(checked.where(bad), root, f"{DELIVERED_TABLE}_rejected"))
    values = [typed(c).alias(c) if c in DELIVERED_FORMS else F.col(c) for c in DELIVERED_SCHEMA.names]
    valid = add_audit_columns(checked.where(~bad).select(*values), load_date, SOURCE_SYSTEM, "full_load", now or utc_now())
    silver = spark.read.parquet(replace_table(valid, root, f"{DELIVERED_TABLE}_silver"))
    log.info("%s: %d lines loaded, %d quarantined", DELIVERED_TABLE, silver.count(), quarantine.count())
    return silver, quarantine


def validated_silver_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of the account rows delivered as text; lines that break the schema are quarantined."""
    return load_validated(read_table(spark, data_dir, DELIVERED_TABLE), run_folder(spark, "accounts"))[0]


# ---------------------------------------------------------------- history


def account_history(rows: DataFrame) -> DataFrame:
    """One row per version of an account with its period of validity.

    A version is an ``id`` with a ``last_updated_date``; rows without either have
    no place in time and are left out. Each version ends where the next one of
    its account begins, so periods have neither gaps nor overlaps.
    """
    dated = rows.select(*ACCOUNT_COLUMNS).where("id is not null and last_updated_date is not null")
    versions = keep_greatest_per_key(dated, ["id", "last_updated_date"]).withColumnRenamed("last_updated_date", "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())


def account_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every account, from Silver and all change extracts, written as a table."""
    silver = read_table(spark, data_dir, "accounts_silver").select(*ACCOUNT_COLUMNS)
    history = account_history(silver.unionByName(read_table(spark, data_dir, ACCOUNT_TABLE).select(*ACCOUNT_COLUMNS)))
    return spark.read.parquet(replace_table(history, run_folder(spark, "accounts"), "account_history"))


# ---------------------------------------------------------------- audit


def silver_source_audit(silver: DataFrame, changes: DataFrame, runs: DataFrame, table: str = ACCOUNT_TABLE) -> DataFrame:
    """Accounts that Silver holds wrongly after the logged daily loads.

    A merge replaces all rows of an account by its latest row in the batch. So
    after any number of merges an account has the latest stamp of the last
    loaded batch that held it, and only accounts in no such batch keep that of
    the first ``silver``. One grouping by ``id`` finds this, without a merge.
    """
    succeeded = (F.col("table_name") == table) & (F.col("load_type") == "incremental") & (F.col("status") == "SUCCESS")
    loaded = runs.where(succeeded).select("load_date", F.lit(True).alias("loaded")).distinct()
    changes = changes.select("id", "last_updated_date", "load_date").join(loaded, "load_date", "left")
    # The first Silver is older than any batch, and NULL sorts first.
    start = silver.select("id", "last_updated_date", F.lit(None).cast("date").alias("load_date"), F.lit(True).alias("loaded"))
    in_silver = F.when(F.col("loaded"), F.struct("load_date", "last_updated_date"))
    found = start.unionByName(changes).where("id is not null").groupBy("id").agg(
        F.max("last_updated_date").alias("source_updated"),
        F.max(in_silver).alias("held"),
        F.max(F.when(F.col("loaded"), F.col("last_updated_date"))).alias("once_loaded"),
    )
    found = found.withColumn("silver_updated", F.col("held.last_updated_date"))
    outdated = F.col("source_updated").isNotNull() & F.coalesce(F.col("silver_updated") < F.col("source_updated"), F.lit(True))
    problem = (
        F.when(F.col("held").isNull(), "missing")
        .when(F.col("once_loaded") == F.col("source_updated"), "overwritten")
        .otherwise("not_loaded")
    )
    return found.where(F.col("held").isNull() | outdated).select("id", problem.alias("problem"), "source_updated", "silver_updated")


def silver_source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that are missing or outdated in Silver after the daily loads of the run log, and why."""
    silver, changes, runs = (read_table(spark, data_dir, t) for t in ("accounts_silver", ACCOUNT_TABLE, "load_runs"))
    return silver_source_audit(silver, changes, runs)
