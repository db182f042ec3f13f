import datetime as dt

from rowcheck import assert_same_rows, data_dir, register_views
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from terrace.operators.upsert import upsert
from terrace.plans import extracts, medallion, reference
from terrace.sources.extract import tumbling_windows

KV = "k bigint, v string"
keys = st.integers(min_value=0, max_value=20)
values = st.text(alphabet="abc ", max_size=3)
PROPERTY = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPERTY
@given(
    target=st.lists(st.tuples(keys, values), max_size=12),
    batch=st.lists(st.tuples(keys, values), max_size=12, unique_by=lambda r: r[0]),
)
def test_upsert_with_unique_keys_is_idempotent(spark, target, batch):
    t = spark.createDataFrame(target, KV)
    b = spark.createDataFrame(batch, KV)
    once = upsert(t, b, ["k"])
    twice = upsert(spark.createDataFrame(once.collect(), KV), b, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == len(target) + len({k for k, _ in batch} - {k for k, _ in target})


@PROPERTY
@given(
    stamps=st.lists(
        st.one_of(
            st.none(),
            st.datetimes(min_value=dt.datetime(2023, 12, 25), max_value=dt.datetime(2024, 1, 10)),
        ),
        max_size=25,
    )
)
def test_tumbling_windows_hold_each_change_once(spark, stamps):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id bigint, ts timestamp_ntz")
    origin = dt.datetime(2024, 1, 1)
    got = tumbling_windows(df, "ts", origin).collect()
    expected = [i for i, s in enumerate(stamps) if s is not None and s >= origin]
    assert sorted(r.id for r in got) == expected
    for r in got:
        assert r.window_start <= r.ts < r.window_end
        assert r.window_end - r.window_start == dt.timedelta(days=1)
        assert r.window_start.hour == 0 and r.window_start.minute == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, duck):
    register_views(duck, data_dir())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for job, sql in (
            (extracts.extract_change_window_job, "extract_change_window"),
            (medallion.account_state_as_of_job, "account_state_as_of"),
            (extracts.tumbling_window_backfill_job, "tumbling_window_backfill"),
        ):
            assert_same_rows(job(spark, data_dir()), duck.execute(reference.query(sql)).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
