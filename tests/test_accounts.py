import datetime as dt

import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, data_dir, register_views

from terrace.plans import accounts, medallion, reference
from terrace.sinks.tables import current_version, read_current
from terrace.sources.tables import read_table

CASES = [
    (accounts.account_history_job, "account_history", ()),
    (accounts.silver_source_audit_job, "silver_source_audit", ()),
    (accounts.validated_silver_load_job, "validated_silver_load", ("load_timestamp",)),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ignored", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, duck, scale, job, sql, ignored):
    register_views(duck, data_dir(scale))
    got = job(spark, data_dir(scale)).drop(*ignored)
    assert got.count() > 0
    assert_same_rows(got, duck.execute(reference.query(sql)).fetchall())


def test_history_at_an_instant_is_the_state_as_of_it(spark):
    history = accounts.account_history_job(spark, data_dir("sf0.001")).persist()
    for instant in (dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 20, 13), dt.datetime(2025, 1, 1)):
        valid = history.where((F.col("valid_from") < F.lit(instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(instant))))
        state = medallion.account_state_as_of_job(spark, data_dir("sf0.001"), instant).where("id is not null")
        columns = ["id", "first_name", "last_name", "is_active", "transaction_date", "revenue", "cost"]
        assert_same_rows(valid.select(*columns, "valid_from"), [tuple(r) for r in state.select(*columns, "last_updated_date").collect()])


def test_audit_agrees_with_a_replay_of_the_loaded_days(spark, tmp_path):
    silver, changes, runs = (read_table(spark, data_dir("sf0.001"), t) for t in ("accounts_silver", "account_changes", "load_runs"))
    loaded = {r.load_date for r in runs.where("table_name = 'account_changes' and load_type = 'incremental' and status = 'SUCCESS'").collect()}
    days = sorted(d for d in loaded if d.day % 6 == 0)
    runs = runs.where(F.col("load_date").isin(days))
    layers, now = medallion.Layers(str(tmp_path)), medallion.utc_now()
    medallion.land_raw_batches(changes, layers, dates=days)
    spec = medallion.account_load(spark, data_dir("sf0.001"))
    replayed = medallion.replay_batches(spark, layers, spec, days, now)
    held = {r[0]: r[1] for r in replayed.where("id is not null").groupBy("id").agg(F.max("last_updated_date")).collect()}
    every = silver.select("id", "last_updated_date").unionByName(changes.select("id", "last_updated_date")).where("id is not null")
    source = {r[0]: r[1] for r in every.groupBy("id").agg(F.max("last_updated_date")).collect()}
    wrong = {i: (s, held.get(i)) for i, s in source.items() if i not in held or (s is not None and (held[i] is None or held[i] < s))}
    got = {r.id: r for r in accounts.silver_source_audit(silver, changes, runs).collect()}
    assert {i: (r.source_updated, r.silver_updated) for i, r in got.items()} == wrong
    assert {i for i, r in got.items() if r.problem == "missing"} == wrong.keys() - held.keys()
    # The same days merged at once leave the same Silver.
    at_once = medallion.Layers(str(tmp_path / "at-once"))
    medallion.catch_up(spark, at_once, spec, changes.where(F.col("load_date").isin(days)), now)
    assert_same_rows(read_current(spark, at_once.silver, spec.table), [tuple(r) for r in replayed.collect()])


# ---------------------------------------------------------------- validation


def delivered(spark, *changed):
    """Made-up delivered lines: one valid line, each time with other values in some columns."""
    line = {"id": "7", "first_name": " Zoë", "last_name": None, "is_active": "True", "transaction_date": "2024-02-29",
            "revenue": "-1.5", "cost": "0", "last_updated_date": "2024-02-29 23:59:59.5"}
    rows = [(i, *(line | c).values()) for i, c in enumerate(changed)]
    return spark.createDataFrame(rows, accounts.DELIVERED_SCHEMA)


def test_lines_are_split_and_failing_columns_named(spark, tmp_path):
    bad = [
        ({"id": None}, ["id"]), ({"id": " 7"}, ["id"]), ({"id": "9223372036854775808"}, ["id"]), ({"id": "٣"}, ["id"]), ({"id": "7\n"}, ["id"]),
        ({"is_active": "1"}, ["is_active"]), ({"transaction_date": "2023-02-29"}, ["transaction_date"]), ({"transaction_date": ""}, ["transaction_date"]),
        ({"revenue": "1,000.00"}, ["revenue"]), ({"revenue": "1e3", "cost": "+1"}, ["revenue", "cost"]), ({"cost": "1."}, ["cost"]),
        ({"cost": "12345678901234567"}, ["cost"]), ({"last_updated_date": "2024-02-29T00:00:00"}, ["last_updated_date"]),
        ({"last_updated_date": "2024-02-29 24:00:00"}, ["last_updated_date"]),
    ]
    good = [{}, {}, {"id": "-9223372036854775808"}, dict.fromkeys(("is_active", "transaction_date", "revenue", "cost", "last_updated_date"))]
    lines = delivered(spark, *[c for c, _ in bad], *good)
    silver, quarantine = accounts.load_validated(lines, str(tmp_path))
    assert {r.line_id: r.failed_columns for r in quarantine.collect()} == {i: columns for i, (_, columns) in enumerate(bad)}
    assert_same_rows(quarantine.drop("failed_columns"), [tuple(r) for r in lines.where(f"line_id < {len(bad)}").collect()])
    assert sorted(r.line_id for r in silver.collect()) == list(range(len(bad), len(bad) + len(good)))
    assert silver.where("id = 7").first().last_updated_date == dt.datetime(2024, 2, 29, 23, 59, 59, 500_000)


def test_a_delivery_without_an_expected_column_writes_nothing(spark, tmp_path):
    accounts.load_validated(delivered(spark, {}), str(tmp_path))
    before = current_version(spark, str(tmp_path), "account_extracts_silver")
    with pytest.raises(accounts.SchemaMismatch, match="cost is missing"):
        accounts.load_validated(delivered(spark, {}, {}).drop("cost"), str(tmp_path))
    assert current_version(spark, str(tmp_path), "account_extracts_silver") == before


# ---------------------------------------------------------------- thirty days


def test_consecutive_days_leave_the_silver_of_a_replay(spark):
    rows = medallion.incremental_load_30_days_job(spark, data_dir("sf0.001"), n_days=4).orderBy("load_date").collect()
    changes = read_table(spark, data_dir("sf0.001"), "account_changes")
    last = changes.agg(F.max("load_date")).first()[0]
    assert [(r.table_name, r.load_date, r.status) for r in rows] == [("account_changes", last - dt.timedelta(n), "SUCCESS") for n in (3, 2, 1, 0)]
    counts = {r.load_date: r["count"] for r in changes.groupBy("load_date").count().collect()}
    assert [r.rows_read for r in rows] == [counts.get(r.load_date, 0) for r in rows]
    final = spark.table("silver.account_changes")
    assert rows[-1].silver_rows == final.count() and rows[0].silver_rows <= rows[-1].silver_rows
    assert rows[-1].gold_rows == final.where("is_active").count()
    every = [r[0] for r in read_table(spark, data_dir("sf0.001"), "accounts_silver").select("id").unionByName(changes.select("id")).distinct().collect()]
    assert {r.id for r in final.select("id").collect()} == set(every)
