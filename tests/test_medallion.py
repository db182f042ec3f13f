import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, data_dir, register_views

from terrace.operators.upsert import upsert
from terrace.plans import extracts, medallion, multi_table, reference
from terrace.plans.medallion import Layers, TableLoad
from terrace.sinks.tables import raw_partitions_write, read_current

D = Decimal

CASES = [
    (extracts.extract_full_snapshot_job, "extract_full_snapshot", {}, ()),
    (extracts.extract_change_window_job, "extract_change_window", {}, ()),
    (extracts.extract_since_date_job, "extract_since_date", {}, ()),
    (extracts.tumbling_window_backfill_job, "tumbling_window_backfill", {}, ()),
    (extracts.raw_landing_by_load_date_job, "raw_landing_by_load_date", {}, ()),
    (medallion.pending_load_batches_job, "pending_load_batches", {}, ()),
    (medallion.load_status_latest_job, "load_status_latest", {}, ()),
    (medallion.late_change_audit_job, "late_change_audit", {}, ()),
    (medallion.raw_silver_reconciliation_job, "raw_silver_reconciliation", {}, ()),
    (medallion.silver_full_load_job, "silver_full_load", {}, ("load_timestamp",)),
    (medallion.silver_incremental_merge_job, "silver_incremental_merge", {}, ("load_timestamp",)),
    (medallion.gold_accounts_rebuild_job, "gold_accounts_rebuild", {}, ()),
    (medallion.account_state_as_of_job, "account_state_as_of", {}, ()),
    (
        medallion.account_monthly_profit_job,
        "account_monthly_profit",
        {"gold_accounts_rebuild": "gold_accounts_rebuild"},
        (),
    ),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,views,ignored", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, duck, scale, job, sql, views, ignored):
    register_views(duck, data_dir(scale))
    expected = duck.execute(reference.query(sql, **views)).fetchall()
    got = job(spark, data_dir(scale))
    assert_same_rows(got.drop(*ignored), expected)


def test_replay_matches_reference_sql_at_small_scale(spark, duck):
    register_views(duck, data_dir("sf0.001"))
    expected = duck.execute(reference.query("medallion_replay_days")).fetchall()
    got = medallion.medallion_replay_days_job(spark, data_dir("sf0.001"))
    assert_same_rows(got.drop("load_timestamp"), expected)


# ---------------------------------------------------------------- upsert rules

KV = "k bigint, v string"


def test_upsert_replaces_matches_inserts_new_and_keeps_the_rest(spark, broadcast_limit):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], KV)
    batch = spark.createDataFrame([(2, "x"), (3, "y")], KV)
    got = sorted(tuple(r) for r in upsert(target, batch, ["k"]).collect())
    assert got == [(1, "a"), (2, "x"), (2, "x"), (3, "y")]


def test_upsert_null_keys_never_match(spark, broadcast_limit):
    target = spark.createDataFrame([(None, "t"), (1, "a")], KV)
    batch = spark.createDataFrame([(None, "s"), (None, "s")], KV)
    got = sorted(upsert(target, batch, ["k"]).collect(), key=lambda r: (r.k or 0, r.v))
    assert [tuple(r) for r in got] == [(None, "s"), (None, "s"), (None, "t"), (1, "a")]


def test_upsert_latest_batch_row_wins(spark):
    schema = "k bigint, v string, ts timestamp_ntz"
    t1, t2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 10)
    target = spark.createDataFrame([(1, "old", t1)], schema)
    batch = spark.createDataFrame([(1, "late", t2), (1, "early", t1), (1, "nul", None)], schema)
    got = upsert(target, batch, ["k"], ["ts"]).collect()
    assert [r.v for r in got] == ["late"]


def test_upsert_rejects_missing_columns(spark):
    target = spark.createDataFrame([(1, "a")], KV)
    with pytest.raises(ValueError):
        upsert(target, spark.createDataFrame([(1,)], "k bigint"), ["k"])


# ---------------------------------------------------------------- loads and run log

ACCOUNT = (
    "id bigint, first_name string, last_name string, is_active boolean, transaction_date date, "
    "revenue decimal(18,2), cost decimal(18,2), last_updated_date timestamp_ntz, load_date date"
)


def _changes(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT)


def _row(i, name, day, hour, load):
    return (i, name, "L", True, day, D("10.00"), D("4.00"), dt.datetime(day.year, day.month, day.day, hour), load)


@pytest.fixture
def layers(spark, tmp_path):
    return Layers(str(tmp_path / "warehouse"))


def test_first_incremental_creates_silver_later_batches_merge(spark, layers):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    changes = _changes(spark, [_row(1, "a", d1, 9, d2), _row(1, "a", d1, 9, d2), _row(2, "b", d2, 9, dt.date(2024, 1, 3))])
    raw_partitions_write(changes, layers.raw, "incremental", "acct")
    spec = TableLoad("acct", keys=["id"], recency=["last_updated_date"])
    now = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    first = medallion.load_to_silver(spark, layers, spec, d2, "incremental", now)
    # The first batch becomes Silver unmerged, repeats included.
    assert first.count() == 2
    second = medallion.load_to_silver(spark, layers, spec, dt.date(2024, 1, 3), "incremental", now)
    assert sorted(r.id for r in second.collect()) == [1, 1, 2]
    assert spark.table("silver.acct").count() == 3
    with pytest.raises(ValueError):
        medallion.load_to_silver(spark, layers, spec, d2, "upsert", now)


def test_day_replayed_after_later_day_restores_its_values(spark, layers):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    changes = _changes(spark, [_row(1, "day1", d1, 9, d1), _row(1, "day2", d2, 9, d2)])
    raw_partitions_write(changes, layers.raw, "incremental", "acct")
    spec = TableLoad("acct", keys=["id"], recency=["last_updated_date"])
    now = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    medallion.replay_batches(spark, layers, spec, [d1, d2], now)
    silver = medallion.load_to_silver(spark, layers, spec, d1, "incremental", now)
    assert [r.first_name for r in silver.collect()] == ["day1"]


def test_gold_failure_logs_failed_keeps_silver_and_reraises(spark, layers):
    d1 = dt.date(2024, 1, 1)
    raw_partitions_write(_changes(spark, [_row(1, "a", d1, 9, d1)]), layers.raw, "incremental", "acct")

    def broken_gold(silver):
        raise RuntimeError("gold transform failed")

    spec = TableLoad("acct", keys=["id"], recency=["last_updated_date"], gold=broken_gold)
    with pytest.raises(RuntimeError, match="gold transform failed"):
        medallion.run_medallion(spark, layers, spec, d1, "incremental")
    log = spark.read.parquet(layers.run_log).collect()
    assert [(r.table_name, r.status) for r in log] == [("acct", "FAILED")]
    assert read_current(spark, layers.silver, "acct").count() == 1


def test_table_without_gold_transform_logs_success(spark, layers):
    d1 = dt.date(2024, 1, 1)
    raw_partitions_write(_changes(spark, [_row(1, "a", d1, 9, d1)]), layers.raw, "full_load", "acct")
    row = medallion.run_medallion(spark, layers, TableLoad("acct"), d1, "full_load").first()
    assert row.status == "SUCCESS" and row.load_type == "full_load"
    assert read_current(spark, layers.gold, "acct_gold") is None


def test_full_load_with_new_column_shows_under_registered_name(spark, layers):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    spec = TableLoad("acct")
    now = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    raw_partitions_write(_changes(spark, [_row(1, "a", d1, 9, d1)]), layers.raw, "full_load", "acct")
    medallion.load_to_silver(spark, layers, spec, d1, "full_load", now)
    wider = _changes(spark, [_row(1, "a", d2, 9, d2)]).withColumn("region", F.lit("EMEA"))
    raw_partitions_write(wider, layers.raw, "full_load", "acct")
    medallion.load_to_silver(spark, layers, spec, d2, "full_load", now)
    assert "region" in spark.table("silver.acct").columns


def test_rerun_picks_failed_and_missing_days(spark):
    schema = "table_name string, load_date date, status string, processed_at timestamp, load_type string"
    t = dt.datetime(2024, 1, 5, 7, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame(
        [
            ("acct", dt.date(2024, 1, 1), "SUCCESS", t, "incremental"),
            ("acct", dt.date(2024, 1, 2), "FAILED", t, "incremental"),
            ("acct", dt.date(2024, 1, 3), "FAILED", t, "incremental"),
            ("acct", dt.date(2024, 1, 3), "SUCCESS", t, "incremental"),
            ("acct", dt.date(2024, 1, 4), "SUCCESS", t, "incremental"),
            ("acct", dt.date(2024, 1, 4), "FAILED", t + dt.timedelta(hours=1), "incremental"),
        ],
        schema,
    )
    days = medallion.days_to_rerun(runs, "acct", "incremental", dt.date(2024, 1, 1), dt.date(2024, 1, 5))
    assert sorted(r.load_date.day for r in days.collect()) == [2, 4, 5]


def test_rows_read_counts_a_large_batch_in_full(spark, tmp_path):
    layers = medallion.Layers(str(tmp_path))
    batch = spark.range(600_000).selectExpr("id", "id AS v")
    batch.write.parquet(f"{layers.raw}/incremental/large/load_date=2024-01-02")
    now = dt.datetime(2024, 1, 3)
    seed = medallion.add_audit_columns(batch.limit(5), dt.date(2024, 1, 1), "test", "full_load", now)
    spec = medallion.TableLoad("large", ["id"], seed_silver=seed)
    silver = medallion.load_to_silver(spark, layers, spec, "2024-01-02", "incremental", now, register=False)
    assert spec.counts["rows_read"] == silver.count() == 600_000


# ---------------------------------------------------------------- raw folders


def test_schema_drift_lists_added_dropped_and_retyped_columns(spark, tmp_path):
    raw = str(tmp_path / "raw")
    for day, schema in (("01", "id bigint, a int, b string"), ("02", "id bigint, a int, b string"), ("03", "id bigint, a string, c date")):
        spark.createDataFrame([], schema).write.parquet(f"{raw}/load_date=2024-01-{day}")
    d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert [tuple(r) for r in medallion.schema_drift(spark, raw).orderBy("column_name").collect()] == [
        (d3, d2, "a", "retyped", "int", "string"),
        (d3, d2, "b", "dropped", "string", None),
        (d3, d2, "c", "added", None, "date"),
    ]


def test_raw_dates_are_replaced_alone_and_written_to_few_files(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(10)]
    rows = spark.createDataFrame([(i, days[i % 10]) for i in range(1000)], "id bigint, load_date date").repartition(8)
    path = raw_partitions_write(rows, str(tmp_path), "incremental", "t")
    assert len(list(tmp_path.rglob("*.parquet"))) == 10
    raw_partitions_write(rows.limit(0).union(spark.createDataFrame([(7, days[3])], rows.schema)), str(tmp_path), "incremental", "t")
    counts = {r.load_date: r["count"] for r in spark.read.parquet(path).groupBy("load_date").count().collect()}
    assert counts == {d: 1 if d == days[3] else 100 for d in days}


def test_table_that_lacks_its_gold_transform_is_logged_failed(spark):
    schema = "table_name string, load_type string, key_columns array<string>, has_gold boolean, window_column string, source_system string"
    specs = spark.createDataFrame([("dim_clients", "full_load", ["client_id"], gold, None, "crm") for gold in (True, False)], schema)
    for gold, status in ((True, "FAILED"), (False, "SUCCESS")):
        runs = multi_table.load_all_tables(spark, data_dir("sf0.001"), specs.where(F.col("has_gold") == gold))
        assert [r.status for r in runs.collect()] == [status]
