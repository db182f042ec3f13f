import datetime as dt

import pytest
from rowcheck import data_dir

from terrace.operators.quality import QualityGateFailed
from terrace.plans import fact_loads, marts
from terrace.session import WAREHOUSE_KEY
from terrace.sinks.tables import current_version, superseded_versions
from terrace.sources.tables import read_table

REPAIRED = "SELECT DISTINCT * FROM ({}) WHERE revenue IS NULL OR revenue >= 0"


def test_both_marts_are_published_or_none(spark, tmp_path, monkeypatch):
    data, root = data_dir("sf0.001"), str(tmp_path)
    fact, clients, products = (read_table(spark, data, t) for t in ("fact_transactions", "dim_clients", "dim_products"))
    assert fact_loads.published_mart(spark, root, "mart_kpi_summary") is None

    def published():
        return [fact_loads.published_mart(spark, root, m).count() for m in ("mart_business_performance", "mart_kpi_summary")]

    fact_loads.publish_marts(fact, clients, products, root, end="2020-12-31")
    before = published()
    with monkeypatch.context() as broken:
        broken.setattr(fact_loads, "monthly_kpis", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fact_loads.publish_marts(fact, clients, products, root)
    assert published() == before
    with monkeypatch.context() as broken:
        broken.setattr(fact_loads, "repair_fact", lambda df, _: fact_loads.RepairedFact(df, df, 0, 0))
        with pytest.raises(QualityGateFailed):
            fact_loads.repaired_mart_refresh(spark, data, root)
    assert published() == before
    fact_loads.publish_marts(fact, clients, products, root)
    assert all(a > b for a, b in zip(published(), before))


def test_a_second_run_replaces_the_marts_of_a_lasting_warehouse(spark, tmp_path):
    spark.conf.set(WAREHOUSE_KEY, str(tmp_path))
    try:
        first = marts.monthly_kpi_summary_job(spark, data_dir("sf0.001"))
        expected = sorted(map(tuple, first.collect()), key=repr)
        second = marts.monthly_kpi_summary_job(spark, data_dir("sf0.001"))
    finally:
        spark.conf.unset(WAREHOUSE_KEY)
    # A reader of the first run's table can still finish.
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr) == expected
    current = current_version(spark, str(tmp_path / "marts"), "mart_kpi_summary")
    assert all(current in f for f in second.inputFiles()) and not any(current in f for f in first.inputFiles())
    assert len(superseded_versions(spark, str(tmp_path / "marts"), "mart_kpi_summary", dt.timedelta(0))) == 1
