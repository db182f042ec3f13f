import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from terrace.operators.upsert import upsert
from terrace.sinks.merge import merge_table, replace_buckets
from terrace.sinks.tables import current_version, read_current, register_table, replace_table, superseded_versions

KV = "k bigint, v string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files(root):
    return {p: p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_a_batch_of_one_bucket_leaves_all_other_files_alone(spark, tmp_path):
    table = spark.range(1000).selectExpr("id AS k", "'old' AS v")
    replace_buckets(table, str(tmp_path), "kv", ["k"], 16)
    before = files(tmp_path)
    merge_table(spark.createDataFrame([(7, "new")], KV), str(tmp_path), "kv", ["k"])
    after = files(tmp_path)
    assert before.items() <= after.items()
    added = spark.read.parquet(*{str(p.parent) for p in after.keys() - before.keys()})
    assert {r.v for r in added.where("k = 7").collect()} == {"new"} and added.count() < 150
    assert rows_of(read_current(spark, str(tmp_path), "kv")) == rows_of(table.withColumn("v", F.when(F.col("k") == 7, "new").otherwise("old")))


def test_merges_that_touch_every_bucket_leave_a_table_of_one_version(spark, tmp_path):
    table = spark.createDataFrame([(None, "kept"), *((k, "old") for k in range(200))], KV)
    for n in range(3):
        path = merge_table(spark.range(200).selectExpr("id AS k", f"'{n}' AS v"), str(tmp_path), "kv", ["k"], seed=table)
    assert len(re.findall(r"v\d{20}-", path)) == 1
    assert rows_of(spark.read.parquet(path)) == rows_of(table.withColumn("v", F.when(F.col("k").isNull(), "kept").otherwise("2")))


@pytest.mark.parametrize("seeded", [True, False])
def test_many_merges_equal_merges_of_the_whole_table(spark, tmp_path, seeded):
    r = random.Random(3)

    def batch(n):
        return spark.createDataFrame([(r.choice([None, *range(30)]), r.choice("abc")) for _ in range(n)], KV)

    whole = batch(40)
    seed = whole if seeded else None
    if not seeded:
        merge_table(whole, str(tmp_path), "kv", ["k"])
    for n in (3, 0, 25, 1):
        changes = batch(n)
        whole = upsert(whole, changes, ["k"])
        path = merge_table(changes, str(tmp_path), "kv", ["k"], seed=seed)
        assert rows_of(spark.read.parquet(path)) == rows_of(whole)
    register_table(spark, "merged", "kv", path, database_location=str(tmp_path / "db"))
    assert rows_of(spark.table("merged.kv")) == rows_of(whole)


def test_empty_and_unsplit_tables_take_merges(spark, tmp_path):
    none = spark.createDataFrame([], KV)
    assert spark.read.parquet(merge_table(none, str(tmp_path), "a", ["k"])).count() == 0
    merge_table(spark.createDataFrame([(1, "x"), (None, "y")], KV), str(tmp_path), "a", ["k"])
    assert rows_of(read_current(spark, str(tmp_path), "a")) == [(1, "x"), (None, "y")]
    replace_table(spark.createDataFrame([(1, "x"), (2, "y")], KV), str(tmp_path), "b")
    merge_table(spark.createDataFrame([("2", "z", 0)], "k string, v string, more int"), str(tmp_path), "b", ["k"])
    assert rows_of(read_current(spark, str(tmp_path), "b")) == [(1, "x"), (2, "z")]


def test_a_failed_merge_changes_nothing_and_readers_keep_their_state(spark, tmp_path):
    merge_table(spark.createDataFrame([(1, "x")], KV), str(tmp_path), "kv", ["k"])
    reader = read_current(spark, str(tmp_path), "kv")
    broken = spark.createDataFrame([(1, "y")], KV).withColumn("v", F.raise_error(F.lit("broken batch")))
    with pytest.raises(Exception, match="broken batch"):
        merge_table(broken, str(tmp_path), "kv", ["k"])
    assert rows_of(read_current(spark, str(tmp_path), "kv")) == [(1, "x")]
    merge_table(spark.createDataFrame([(1, "z")], KV), str(tmp_path), "kv", ["k"])
    assert rows_of(reader) == [(1, "x")]


def test_only_unused_old_versions_are_named_for_removal(spark, tmp_path):
    one = spark.createDataFrame([(1, "x")], KV)
    first, second = (replace_table(one, str(tmp_path), "kv") for _ in range(2))
    assert superseded_versions(spark, str(tmp_path), "kv") == []
    assert superseded_versions(spark, str(tmp_path), "kv", dt.timedelta(0)) == [first]
    replace_buckets(spark.range(50).selectExpr("id AS k", "'x' AS v"), str(tmp_path), "kv", ["k"], 8)
    for _ in range(2):
        merge_table(one, str(tmp_path), "kv", ["k"])
    old = superseded_versions(spark, str(tmp_path), "kv", dt.timedelta(0))
    assert {first, second} < set(old) and len(old) == 3
    assert not any(v.rsplit("/", 1)[1] in current_version(spark, str(tmp_path), "kv") for v in old)
