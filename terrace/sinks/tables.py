"""Table writes for the raw, Silver and Gold layers.

Plain Parquet has no transaction log, and overwriting a folder that the same
plan reads destroys it.  Layer tables are therefore versioned: every
replacement is written to a new folder ``{root}/{table}/v{micros}-{id}``, and
readers take the newest version that carries Spark's ``_SUCCESS`` marker.  A
failed write leaves the previous version current.

A table that is merged by key is split into hash buckets, one folder each
(``v.../_bucket=7``).  A merge writes a version with only the buckets it
touched, so a table consists of the newest copy of every bucket.  Rows without a
key match nothing and are never replaced: those of all versions count. A merge
that touches every bucket writes the whole table, and older versions are no
longer looked at.

``superseded_versions`` names the versions that no new reader needs, for the
owner of the storage to expire.  ``remove_superseded`` removes only those that the
running program wrote itself.

Raw folders are dated: ``{root}/{load_type}/{table}/load_date={date}``.  A
rerun replaces only the dates it writes.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession


#: Partition column of tables split by key, and the bucket of rows without one.
BUCKET, NO_KEY = "_bucket", "none"
#: Names of the version folders that this program has begun to write.
_OWN_VERSIONS: set[str] = set()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


# ---------------------------------------------------------------- versioned layer tables


def new_version_path(root: str, table: str) -> str:
    """A fresh, time-ordered version folder for ``table``."""
    name = f"v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    _OWN_VERSIONS.add(name)
    return f"{root.rstrip('/')}/{table}/{name}"


def replace_table(df: DataFrame, root: str, table: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the new current version of ``table``; returns its folder.

    Rows and schema are both replaced.  The previous version stays readable
    until the write commits, so a plan may read the table it replaces.
    """
    path = new_version_path(root, table)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_bucketed(df: DataFrame, root: str, table: str, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Write ``df`` as the new current version of ``table`` and return what was written, split so that joins on ``keys`` don't shuffle it.

    Spark knows the split of catalog tables only, so the version has a name while
    it is written and looked up. The files don't depend on it.
    """
    spark, name = df.sparkSession, f"{table}_{uuid.uuid4().hex}"
    dealt = df.repartition(n_buckets, *keys).write.format("parquet").bucketBy(n_buckets, *keys)
    dealt.option("path", new_version_path(root, table)).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {_quote(name)}")
    return written


def mark_committed(spark: SparkSession, version: str) -> None:
    """Make a version folder current that several tables were written into, all at the same moment."""
    path, fs = _hadoop_fs(spark, f"{version}/_SUCCESS")
    fs.create(path).close()


def _committed(spark: SparkSession, root: str, table: str) -> Iterator[str]:
    """Version names of ``table`` that carry a reader's success marker, newest first; older ones are only looked at on demand."""
    base = f"{root.rstrip('/')}/{table}"
    names = [n for n in reversed(list_children(spark, base)) if re.match(r"v\d{20}-", n)]
    return (n for n in names if path_exists(spark, f"{base}/{n}/_SUCCESS"))


def _in_use(spark: SparkSession, root: str, table: str) -> dict[str, list[str] | None]:
    """The versions that make up the current table; for one with buckets, which of them it still provides."""
    used: dict[str, list[str] | None] = {}
    replaced: set[str] = set()
    for name in _committed(spark, root, table):
        if not name.endswith(("-merge", "-buckets")):
            return used or {name: None}
        folders = list_children(spark, f"{root.rstrip('/')}/{table}/{name}")
        buckets = [f.removeprefix(f"{BUCKET}=") for f in folders if f.startswith(f"{BUCKET}=")]
        if left := [b for b in buckets if b == NO_KEY or b not in replaced]:
            used[name] = left
        replaced.update(buckets)
        if name.endswith("-buckets"):
            break
    return used


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the newest committed state of ``table``, or None if none exists.

    For a table with buckets this is a pattern over the folders in use, which
    Spark reads like any other path.
    """
    base, used = f"{root.rstrip('/')}/{table}", _in_use(spark, root, table)
    if not used:
        return None
    if None in used.values():
        return f"{base}/{next(iter(used))}"
    return f"{base}/{{{','.join(f'{name}/{BUCKET}={{{",".join(buckets)}}}' for name, buckets in used.items())}}}"


def current_buckets(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """Folder of each bucket of the current table; empty for a table without buckets."""
    base = f"{root.rstrip('/')}/{table}"
    return {b: f"{base}/{name}/{BUCKET}={b}" for name, left in _in_use(spark, root, table).items() for b in left or ()}


def superseded_versions(spark: SparkSession, root: str, table: str, older_than: dt.timedelta = dt.timedelta(days=7)) -> list[str]:
    """Folders of ``table`` that the current state does not use and that were replaced ``older_than`` ago.

    A reader that started before the replacement still has them open, so the
    age has to exceed the longest read.
    """
    limit = (time.time() - older_than.total_seconds()) * 1e6
    used, committed = _in_use(spark, root, table), list(_committed(spark, root, table))
    replaced_at = dict(zip(committed[1:], (int(n[1:21]) for n in committed)))
    return [f"{root.rstrip('/')}/{table}/{n}" for n in committed if n not in used and replaced_at.get(n, limit) < limit]


def remove_superseded(spark: SparkSession, root: str, table: str) -> list[str]:
    """Remove the versions of ``table`` that this program wrote and has replaced since; returns those of other programs.

    For data that must not outlive its replacement. A reader of a removed version fails.
    """
    left = []
    for folder in superseded_versions(spark, root, table, dt.timedelta(0)):
        if folder.rsplit("/", 1)[1].removesuffix("-merge").removesuffix("-buckets") in _OWN_VERSIONS:
            path, fs = _hadoop_fs(spark, folder)
            fs.delete(path, True)
        else:
            left.append(folder)
    return left


def read_current(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame | None:
    """The current version of ``table``, or None if it was never written."""
    path = current_version(spark, root, table)
    return None if path is None else spark.read.format(fmt).load(path)


# ---------------------------------------------------------------- dated raw folders


def raw_partition_write(df: DataFrame, root: str, load_type: str, table: str, load_date) -> str:
    """Land ``df`` unchanged in the raw folder of one date, replacing only that date."""
    from terrace.sources.tables import raw_partition_path

    path = raw_partition_path(root, load_type, table, load_date)
    df.write.mode("overwrite").parquet(path)
    return path


def raw_partitions_write(df: DataFrame, root: str, load_type: str, table: str, date_column: str = "load_date") -> str:
    """Land rows in the raw folder of their own date, replacing only the dates present.

    Uses dynamic partition overwrite: folders of dates the batch does not carry
    are left as they were.  NULL dates land in Spark's default NULL partition.
    The rows are dealt by date first, so the number of files follows the data
    size; Spark splits large dates.
    """
    path = f"{root.rstrip('/')}/{load_type}/{table}"
    (
        df.hint("rebalance", date_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column)
        .parquet(path)
    )
    return path


# ---------------------------------------------------------------- catalog


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    fmt: str = "parquet",
    database_location: str | None = None,
) -> str:
    """Make ``path`` queryable as ``database.name``; re-registering repoints the name.

    The database is created if missing (at ``database_location`` when given).
    A view is used, so a replaced schema shows up under the same name.
    """
    where = ""
    if database_location:
        where = " LOCATION '" + database_location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(database)}.{_quote(name)} AS SELECT * FROM {fmt}.`{location}`")
    return f"{database}.{name}"
