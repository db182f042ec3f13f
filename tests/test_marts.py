import datetime as dt
from decimal import Decimal

import pytest
from rowcheck import assert_same_rows, data_dir, register_views

from terrace.operators.marts import MART_COLUMNS, business_mart, monthly_kpis
from terrace.plans import marts, reference
from terrace.plans.dashboards import dashboard_cube

D = Decimal


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_business_mart_matches_reference_sql(spark, duck, scale):
    register_views(duck, data_dir(scale))
    got = marts.business_performance_mart_job(spark, data_dir(scale))
    expected = duck.execute(reference.load("business_performance_mart")).fetchall()
    assert_same_rows(got, expected, MART_COLUMNS)
    assert str(got.schema["profit_margin_pct"].dataType) == "DecimalType(26,2)"


FACT = (
    "order_id bigint, client_id bigint, product_id bigint, transaction_date date, revenue decimal(18,2), "
    "cost decimal(18,2), processing_time int, status string, load_date date"
)


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def _dims(spark, clients, products=()):
    c = spark.createDataFrame(
        list(clients), "client_id bigint, client_name string, client_segment string, client_region string"
    )
    p = spark.createDataFrame(list(products), "product_id bigint, product_name string, product_category string")
    return c, p


def test_survivor_with_null_revenue_drops_the_order(spark):
    day = dt.date(2020, 1, 5)
    fact = _fact(
        spark,
        [
            (1, 7, 3, day, None, D("1.00"), 5, "completed", dt.date(2020, 1, 9)),
            (1, 7, 3, day, D("10.00"), D("1.00"), 5, "completed", dt.date(2020, 1, 8)),
            (2, 7, 3, day, D("10.00"), D("1.00"), 5, "completed", dt.date(2020, 1, 8)),
        ],
    )
    clients, products = _dims(spark, [(7, "A", "SMB", "EMEA")])
    out = business_mart(fact, clients, products, "2019-01-01", "2024-12-31").collect()
    assert [r.order_id for r in out] == [2]


def test_duplicate_dimension_id_fans_out_and_unknown_keeps_nulls(spark):
    day = dt.date(2020, 1, 5)
    fact = _fact(
        spark,
        [
            (1, 7, 3, day, D("800.00"), D("799.00"), 5, "Completed", day),
            (2, -1, None, day, D("0.00"), D("1.00"), None, None, day),
        ],
    )
    clients, products = _dims(spark, [(7, "A", "SMB", "EMEA"), (7, "A ", "SMB", "EMEA")])
    out = sorted(business_mart(fact, clients, products).collect(), key=lambda r: (r.order_id, r.client_name or ""))
    assert [r.order_id for r in out] == [1, 1, 2]
    assert out[0].profit_margin_pct == D("0.13")
    assert out[0].is_completed == 0
    assert out[2].client_name is None and out[2].profit_margin_pct is None and out[2].is_completed == 0


def test_growth_skips_empty_months_and_flips_on_negative_previous(spark):
    rows = [
        ("A", 2020, 1, 1, D("100.00")),
        ("A", 2020, 3, 1, D("150.00")),
        ("B", 2020, 1, 1, D("-100.00")),
        ("B", 2020, 2, 1, D("50.00")),
        ("C", 2020, 1, 1, D("0.00")),
        ("C", 2020, 2, 1, D("5.00")),
    ]
    mart = spark.createDataFrame(rows, "client_name string, year int, month int, quarter int, revenue decimal(18,2)")
    mart = mart.selectExpr(
        "*",
        "revenue as profit",
        "cast(null as decimal(26,2)) as profit_margin_pct",
        "1L as order_id",
        "1 as processing_time",
        "0 as is_completed",
    )
    out = {(r.client_name, r.month): r for r in monthly_kpis(mart).collect()}
    assert out[("A", 3)].prev_month_revenue == D("100.00")
    assert out[("A", 3)].revenue_growth_pct == D("50.00")
    assert out[("B", 2)].revenue_growth_pct == D("-150.00")
    assert out[("C", 2)].revenue_growth_pct is None
    assert out[("A", 1)].prev_month_revenue is None


def test_the_cube_repeats_rows_for_its_levels_only_after_the_joins(spark):
    fact = _fact(
        spark,
        [(n, 1, n, dt.date(2024, 2 * n - 1, 5), D("5.00"), D("2.00"), 5, "completed", dt.date(2024, 6, 1)) for n in (1, 2)],
    )
    clients, products = _dims(spark, [(1, "A", "SMB", "EMEA"), (1, "A", "SMB", "APAC")], [(1, "Tea", "Food")])
    cube = dashboard_cube(fact, clients, products)
    joins = [line for line in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line]
    assert joins and not [line for line in joins if "by_" in line]
    total = cube.where("period in ('all', 'year', 'quarter') and not by_region and by_segment and not by_category")
    assert sorted((r.period, r.quarter, int(r.total_revenue), r.orders, r.clients) for r in total.collect()) == [
        ("all", None, 20, 2, 1), ("quarter", 1, 20, 2, 1), ("year", None, 20, 2, 1),
    ]


def test_lifetime_kpis_count_orders_and_months_once_without_a_table_of_distinct_values(spark, tmp_path):
    def row(order, client, day, status="completed"):
        return (order, client, 1, day, D("5.00"), None if order == 2 else D("2.00"), 5, status, dt.date(2024, 12, 31))

    march, april, last = dt.date(2019, 3, 5), dt.date(2019, 4, 5), dt.date(2024, 12, 31)
    rows = [row(1, 7, march), row(2, 7, march, "pending"), row(3, 7, last), row(None, 7, april), row(4, 8, april)]
    clients, products = _dims(spark, [(7, "A", "SMB", "EMEA"), (7, "A", "SMB", "APAC")], [(1, "Tea", "Food")])
    for name, table in (("fact_transactions", _fact(spark, rows)), ("dim_clients", clients), ("dim_products", products)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kpis = marts.client_lifetime_kpis_job(spark, str(tmp_path))
    assert "Expand" not in kpis._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in kpis.collect()) == [
        (7, march, last, D("40.00"), D("18.00"), 3, 3, 2), (8, april, april, D("5.00"), D("3.00"), 1, 1, 1),
    ]
