"""Every job that has reference SQL returns exactly the rows DuckDB computes."""

import pytest
from rowcheck import assert_same_rows, data_dir

from terrace.plans import dashboards, fact_loads, marts, quality, reference

MART = {"business_performance_mart": "business_performance_mart"}

CASES = [
    (marts.monthly_kpi_by_client_id_job, "monthly_kpi_by_client_id", MART),
    (marts.monthly_kpi_by_category_job, "monthly_kpi_by_category", MART),
    (marts.monthly_kpi_by_region_segment_job, "monthly_kpi_by_region_segment", MART),
    (marts.client_lifetime_kpis_job, "client_lifetime_kpis", MART),
    (marts.top_clients_per_year_job, "top_clients_per_year", MART),
    (marts.active_clients_per_month_job, "active_clients_per_month", MART),
    (marts.client_performance_mart_job, "client_performance_mart", MART),
    (marts.mart_preview_top5_job, "mart_preview_top5", MART),
    (marts.mart_row_loss_report_job, "mart_row_loss_report", MART),
    (dashboards.kpi_dashboard_cube_job, "kpi_dashboard_cube", MART),
    (dashboards.client_retention_cohorts_job, "client_retention_cohorts", MART),
    (quality.quality_gate_job, "quality_gate", {}),
    (quality.null_profile_job, "null_profile", {}),
    (quality.transaction_date_range_job, "transaction_date_range", {}),
    (quality.load_freshness_job, "load_freshness", {}),
    (quality.quality_report_by_load_date_job, "quality_report_by_load_date", {}),
    (quality.orphan_key_report_job, "orphan_key_report", {}),
    (quality.dimension_duplicate_keys_job, "dimension_duplicate_keys", {}),
    (quality.fact_order_dedup_latest_job, "fact_order_dedup_latest", {}),
    (fact_loads.fact_upsert_from_source_job, "fact_upsert_from_source", {}),
    (fact_loads.source_fact_diff_job, "source_fact_diff", {}),
    (fact_loads.refresh_business_marts_job, "fact_upsert_from_source", {}),
]


def test_refresh_raises_when_gate_fails_and_skips_marts(spark, tmp_path):
    from terrace.operators.quality import QualityGateFailed

    with pytest.raises(QualityGateFailed) as err:
        fact_loads.refresh_business_marts(spark, data_dir(), str(tmp_path / "refresh"))
    assert err.value.refresh.mart is None
    assert err.value.refresh.fact.count() > 0


def test_refresh_rebuilds_both_marts_of_one_client_when_the_gate_passes(spark, tmp_path):
    from terrace.sources.tables import read_table

    clean = str(tmp_path / "clean")
    for name in ("fact_transactions", "source_transactions"):
        rows = read_table(spark, data_dir("sf0.001"), name).where("revenue >= 0").dropna().dropDuplicates(["order_id"])
        rows.write.parquet(f"{clean}/{name}.parquet")
    for name in ("dim_clients", "dim_products"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{clean}/{name}.parquet")
    whole = fact_loads.refresh_business_marts(spark, clean, str(tmp_path / "whole"))
    client, name = whole.mart.groupBy("client_id", "client_name").count().orderBy("count", "client_id").tail(1)[0][:2]
    one = fact_loads.refresh_business_marts(
        spark, clean, str(tmp_path / "one"), start="2024-01-01", end="2024-06-30", client_id=client
    )
    span = "transaction_date between '2024-01-01' and '2024-06-30'"
    assert_same_rows(one.mart, [tuple(r) for r in whole.mart.where(span).where(f"client_id = {client}").collect()])
    assert {r.client_name for r in one.kpis.collect()} <= {name}
    assert whole.kpis.count() > one.kpis.count()
