"""Readers for Parquet tables, dated raw folders and layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_partition_path(root: str, load_type: str, table: str, load_date) -> str:
    """Folder of one dated raw batch: ``{root}/{load_type}/{table}/load_date={date}``."""
    return f"{root.rstrip('/')}/{load_type}/{table}/load_date={load_date}"


def raw_partition_scan(spark: SparkSession, root: str, load_type: str, table: str, load_date) -> DataFrame:
    """Read exactly one dated raw folder.

    The leaf is read directly, so ``load_date`` is not added as a column and no
    other date is listed.
    """
    return spark.read.parquet(raw_partition_path(root, load_type, table, load_date))


def raw_table_scan(spark: SparkSession, root: str, load_type: str, table: str) -> DataFrame:
    """Read every dated folder of a raw table, with ``load_date`` as a partition column.

    Filters on ``load_date`` prune folders at planning time.
    """
    return spark.read.option("basePath", f"{root.rstrip('/')}/{load_type}/{table}").parquet(
        f"{root.rstrip('/')}/{load_type}/{table}/load_date=*"
    )
