import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, data_dir

from terrace.operators.clean import latest_per_key, require_not_null
from terrace.operators.marts import REQUIRED_FOR_MART, enrich, monthly_kpis
from terrace.sources.tables import read_table
from terrace.streaming import kpi_deltas

# Doubles cannot hold this id.
LARGE_ID = 2**53 + 1


def test_kpi_stream_stopped_between_its_two_writes_ends_with_the_batch_result(spark, tmp_path, monkeypatch):
    fact = read_table(spark, data_dir("sf0.001"), "fact_transactions")
    products = read_table(spark, data_dir("sf0.001"), "dim_products")
    clients = read_table(spark, data_dir("sf0.001"), "dim_clients")
    large = F.lit(LARGE_ID).alias("client_id")
    clients = clients.unionByName(clients.limit(1).withColumns({"client_id": large, "client_name": F.lit("Large id")}))
    # One order twice: first without a client, then with the large id.
    order = fact.dropna().limit(1).withColumn("order_id", F.lit(-5).cast("bigint"))
    early = order.withColumns({"client_id": F.lit(None).cast("bigint"), "load_date": F.date_sub("load_date", 9)})
    fact = fact.unionByName(early).unionByName(order.withColumn("client_id", large))
    landed = str(tmp_path / "landed")
    fact.repartition(2).write.parquet(landed)

    def run():
        return kpi_deltas.stream_kpi_summary_incremental(
            spark, landed, clients, products, str(tmp_path / "tables"), str(tmp_path / "checkpoint"), max_files_per_trigger=1
        )

    def stop(totals):
        raise RuntimeError("stopped before the summary")

    with monkeypatch.context() as patched:
        patched.setattr(kpi_deltas, "summary_from_totals", stop)
        with pytest.raises(Exception, match="stopped before the summary"):
            run()
    found = run()
    mart = enrich(require_not_null(latest_per_key(fact, ["order_id"], "load_date"), REQUIRED_FOR_MART), clients, products)
    expected = monthly_kpis(mart, ["client_name"])
    assert found.where("client_name = 'Large id'").count() == 1
    assert_same_rows(found.select(*expected.columns), [tuple(r) for r in expected.collect()])


def test_micro_batches_join_the_fact_without_a_shuffle(spark, tmp_path, monkeypatch):
    from terrace.operators.upsert import upsert
    from terrace.streaming import facts

    fact, source = (read_table(spark, data_dir("sf0.001"), t) for t in ("fact_transactions", "source_transactions"))
    landed, plans, plan_upsert = str(tmp_path / "landed"), [], facts.plan_upsert
    source.repartition(2).write.parquet(landed)

    def planned(*args):
        plan = plan_upsert(*args)
        plans.append(plan.result._jdf.queryExecution().executedPlan().toString())
        return plan

    monkeypatch.setattr(facts, "plan_upsert", planned)
    found = facts.stream_source_to_fact(spark, landed, fact, str(tmp_path / "tables"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    assert len(plans) == 2 and not [p for p in plans if "Exchange hashpartitioning" in p]
    assert not [t for t in spark.catalog.listTables() if not t.isTemporary]
    assert_same_rows(found, [tuple(r) for r in upsert(fact, source, facts.FACT_KEYS, ["load_date"]).collect()])
