import datetime as dt
from decimal import Decimal

import pytest
from rowcheck import data_dir, register_views

from terrace.operators.quality import QualityGateFailed, approx_distinct, null_profile
from terrace.plans import quality

D = Decimal
SCHEMA = "id bigint, revenue decimal(18,2), transaction_date date, score double, note string"


def test_three_identical_rows_are_two_duplicates_and_fail_the_gate(spark):
    row = (1, D("5.00"), dt.date(2024, 1, 1), 1.0, "x")
    df = spark.createDataFrame([row, row, row], SCHEMA)
    with pytest.raises(QualityGateFailed, match="2 duplicate rows") as err:
        quality.gate(df, "t")
    assert err.value.verdict.first()["duplicate_rows"] == 2


def test_nulls_zero_revenue_and_future_dates_pass(spark):
    rows = [
        (1, None, None, None, None),
        (2, D("0.00"), dt.date(2031, 1, 1), float("nan"), ""),
        (3, D("1.00"), dt.date(2030, 6, 1), 2.0, " "),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    check = quality.check_table(df, "t")
    assert check.report_row["passed"] is True
    assert check.report_row["future_rows"] == 2
    assert check.null_counts == {"id": 0, "revenue": 1, "transaction_date": 1, "score": 1, "note": 1}
    # NaN and empty text are values, not NULL.
    assert null_profile(df).first().asDict() == check.null_counts


def test_empty_table_passes_with_zero_counts(spark):
    df = spark.createDataFrame([], SCHEMA)
    row = quality.check_table(df, "t").report_row
    assert (row["total_rows"], row["duplicate_rows"], row["negative_rows"], row["future_rows"]) == (0, 0, 0, 0)
    assert row["passed"] is True


def test_table_without_revenue_or_dates_reports_null_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    row = quality.check_table(df, "t").report_row
    assert row["negative_rows"] is None and row["future_rows"] is None
    assert row["duplicate_rows"] == 1 and row["passed"] is False


def test_all_tables_report_adapts_to_columns(spark, duck):
    register_views(duck, data_dir())
    got = {r.table_name: r for r in quality.quality_report_all_tables_job(spark, data_dir()).collect()}
    assert set(got) == set(quality.WAREHOUSE_TABLES)
    for name in quality.WAREHOUSE_TABLES:
        total, distinct = duck.execute(f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) FROM {name}").fetchall()[0]
        assert got[name].total_rows == total
        assert got[name].duplicate_rows == total - distinct
    assert got["retail_orders"].negative_rows is None and got["dim_clients"].future_rows is None
    neg = duck.execute("SELECT count(*) FILTER (WHERE revenue < 0) FROM account_changes").fetchall()[0][0]
    assert got["account_changes"].negative_rows == neg


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_active_clients_within_tolerance(spark, duck, scale):
    register_views(duck, data_dir(scale))
    exact = {
        (y, m): (c, n)
        for y, m, c, n in duck.execute(
            "SELECT year(transaction_date), month(transaction_date), count(DISTINCT client_id), count(*) "
            "FROM fact_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    got = quality.approx_active_clients_per_month_job(spark, data_dir(scale)).collect()
    assert len(got) == len(exact)
    for r in got:
        c, n = exact[(r.year, r.month)]
        assert r.rows == n
        if c < 100:
            assert r.approx_clients == c
        else:
            assert abs(r.approx_clients - c) <= 0.05 * c


def test_approx_distinct_is_exact_for_small_groups_and_close_for_large(spark):
    rows = [(1, i % 99) for i in range(5000)] + [(2, i) for i in range(20000)] + [(3, None)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {r.g: r.approx_distinct for r in approx_distinct(df, ["g"], "v", exact_below=1000).collect()}
    assert got[1] == 99 and got[3] == 0
    assert abs(got[2] - 20000) <= 0.05 * 20000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_profile_within_tolerance(spark, duck, scale):
    register_views(duck, data_dir(scale))
    got = {r.column_name: r for r in quality.approx_quality_profile_job(spark, data_dir(scale)).collect()}
    cols = [r[0] for r in duck.execute("DESCRIBE fact_transactions").fetchall()]
    assert list(got) == cols
    for c in cols:
        nulls, distinct = duck.execute(
            f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") FROM fact_transactions'
        ).fetchall()[0]
        assert got[c].null_count == nulls
        if distinct < 100:
            assert got[c].approx_distinct == distinct
        else:
            assert abs(got[c].approx_distinct - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_processing_time_percentiles_rank_within_one_percent(spark, duck, scale):
    register_views(duck, data_dir(scale))
    values = {}
    for y, s, p in duck.execute(
        "SELECT year(transaction_date), status, processing_time FROM fact_transactions"
    ).fetchall():
        values.setdefault((y, s), [])
        if p is not None:
            values[(y, s)].append(p)
    got = quality.processing_time_percentiles_job(spark, data_dir(scale)).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.year, r.status)])
        assert r.n == len(vs)
        if not vs:
            assert r.p50 is None and r.p95 is None
            continue
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = q * len(vs)
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            # Some rank occupied by v lies within 1% of the count of the target rank.
            assert lo - 0.01 * len(vs) - 1 <= target <= hi + 0.01 * len(vs) + 1


def test_validate_schema_lists_missing_unexpected_and_retyped_columns(spark):
    from pyspark.sql import types as T

    from terrace.operators.quality import validate_schema

    df = spark.createDataFrame([("1", "x", 5), ("two", None, 6), (None, "y", 7)], "id string, note string, extra int")
    expected = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("day", T.DateType())]
    )
    got = {r.column_name: r for r in validate_schema(df, expected).collect()}
    assert got["id"].issue == "retyped" and got["id"].failed_values == 1
    assert got["day"].issue == "missing" and got["extra"].issue == "unexpected"
    assert "note" not in got
