import datetime as dt

import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, data_dir, register_views

from terrace.plans import erasure, reference
from terrace.plans.medallion import ACCOUNT_COLUMNS, ACCOUNT_TABLE
from terrace.sinks.tables import list_children, read_current


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_rows_of_each_layer(spark, duck, scale):
    register_views(duck, data_dir(scale))
    expected = duck.execute(reference.query("closed_account_erasure", account_history="account_history", silver="medallion_replay_days")).fetchall()
    assert expected
    assert_same_rows(erasure.closed_account_erasure_job(spark, data_dir(scale)), expected)


def test_no_layer_or_older_version_holds_an_erased_account(spark):
    layers, spec = erasure.load_layers(spark, data_dir("sf0.001"))

    def held():
        raw = spark.read.parquet(f"{layers.raw}/incremental/{ACCOUNT_TABLE}")
        return [raw, read_current(spark, layers.silver, spec.table), read_current(spark, layers.gold, f"{spec.table}_gold")]

    # All accounts of one day, so that its raw folder is left without rows.
    day = held()[0].groupBy("load_date").count().orderBy("count", "load_date").first().load_date
    ids = {r.id for r in held()[0].where(F.col("load_date") == day).select("id").collect()} | {-1}
    erased = spark.createDataFrame([(i,) for i in ids], "id long")
    expected = [[tuple(r) for r in rows.drop("_bucket").collect() if r.id not in ids] for rows in held()]
    report = {r.id: r for r in erasure.erase_accounts(spark, layers, spec, erased).collect()}
    assert report.keys() == ids and tuple(report[-1]) == (-1, 0, 0, 0)
    for rows, kept in zip(held(), expected):
        assert_same_rows(rows.drop("_bucket"), kept)
    assert len(list_children(spark, f"{layers.silver}/{spec.table}")) == len(list_children(spark, f"{layers.gold}/{spec.table}_gold")) == 1
    again = erasure.erase_accounts(spark, layers, spec, erased)
    assert again.agg(F.sum(F.col("raw_rows") + F.col("silver_rows") + F.col("gold_rows"))).first()[0] == 0


def test_only_accounts_closed_before_the_instant(spark):
    then, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # Made-up accounts: closed, reopened, closed too late, of unknown status, without a date, without an id.
    states = [(1, True, then), (1, False, then + dt.timedelta(1)), (2, False, then), (2, True, later), (3, False, later), (4, None, then), (5, False, None), (None, False, then)]
    rows = spark.createDataFrame(states, "id long, is_active boolean, last_updated_date timestamp_ntz")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in ACCOUNT_COLUMNS if c not in rows.columns})
    assert [r.id for r in erasure.closed_accounts(rows, later).collect()] == [1]
