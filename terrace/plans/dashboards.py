"""Report tables on top of the business performance mart: the dashboard cube and client retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.columns import date_parts, profit, ratio_pct_half_up
from terrace.operators.marts import clean_fact
from terrace.plans.marts import MART_END, MART_START, load_star, mart_rows
from terrace.session import table_folder
from terrace.sinks.tables import replace_table

CUBE_COLUMNS = (
    "period", "year", "quarter", "month", "by_region", "client_region", "by_segment", "client_segment",
    "by_category", "product_category", "total_revenue", "total_profit", "orders", "clients",
)
PERIODS = ("all", "year", "quarter", "month")


# ---------------------------------------------------------------- cube


def join_groups(facts: DataFrame, dim: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    """Facts at every level of ``attributes`` (flag: its attribute), once for each group that their ``key`` belongs to.

    ``copies`` says how many rows of ``dim`` put the key into the group: sums
    count a fact once for each, distinct counts once. A key without a row in
    ``dim`` is in the group of NULLs. All groups of a key are one row of the
    join, so facts are repeated only after they have been shuffled.
    """
    flags, names = list(attributes), list(attributes.values())
    levels = dim.select(key, *names)
    alone = dim.sparkSession.range(1).select(*[F.lit(None).cast(dim.schema[a].dataType).alias(a) for a in names])
    for flag, name in attributes.items():
        levels, alone = (rows.withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True)))) for rows in (levels, alone))
        levels = levels.withColumn(name, F.when(F.col(flag), F.col(name)))
    groups = levels.groupBy(key, *flags, *names).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    group = F.struct(*flags, *names, "copies")
    per_key = groups.groupBy(key).agg(F.collect_list(group).alias("groups"))
    unknown = alone.withColumn("copies", F.lit(1)).agg(F.collect_list(group).alias("unknown"))
    joined = facts.join(per_key, key, "left").crossJoin(F.broadcast(unknown))
    joined = joined.withColumn("group", F.explode(F.coalesce("groups", "unknown")))
    copies = F.col("group.copies")
    return joined.withColumns({"revenue": F.col("revenue") * copies, "profit": F.col("profit") * copies}).select(
        *facts.columns, *[F.col("group")[c].alias(c) for c in (*flags, *names)]
    )


def dashboard_cube(clean: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders and distinct clients at 32 levels, from one row per order.

    The levels are four periods by each subset of region, segment and category.
    An order has one client, product and month, so orders add up. So do clients
    once each is counted only in its first month of a period: rows shrink to one
    per month and group before they are repeated for the periods.
    """
    dates = ["year", "quarter", "month"]
    category = {"by_category": "product_category"}
    client = {"by_region": "client_region", "by_segment": "client_segment"}
    facts = clean.withColumns(date_parts("transaction_date")).select(
        "client_id", "product_id", *dates, "revenue", profit().alias("profit"), F.col("order_id").isNotNull().cast("long").alias("orders")
    )
    sums = [F.sum(c).alias(c) for c in ("revenue", "profit", "orders")]
    facts = join_groups(facts, products, "product_id", category)
    facts = facts.groupBy("client_id", *dates, *category, *category.values()).agg(*sums)
    # Dealt by client alone, the rows are in place for the join with the clients too.
    so_far = Window.partitionBy("client_id").orderBy(*category, *category.values(), *dates)
    same, new = F.lit(True), {}
    for c in (*category, *category.values()):
        same = same & F.lag(c).over(so_far).eqNullSafe(F.col(c))
    for name, date in zip(PERIODS, [None, *dates]):
        same = same if date is None else same & F.lag(date).over(so_far).eqNullSafe(F.col(date))
        first = F.row_number().over(so_far) == 1
        new[f"new_{name}"] = (first | ~same).cast("long")
    facts = join_groups(facts.withColumns(new), clients, "client_id", client)
    flags = [*category, *category.values(), *client, *client.values()]
    monthly = facts.groupBy(*dates, *flags).agg(*sums, *[F.sum(c).alias(c) for c in new])
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            *[(F.col(d) if i < n else F.lit(None).cast("int")).alias(d) for i, d in enumerate(dates)],
            F.col(f"new_{name}").alias("clients"),
        )
        for n, name in enumerate(PERIODS)
    ]
    levels = monthly.select(F.explode(F.array(*periods)).alias("at"), *flags, "revenue", "profit", "orders")
    return levels.select("at.*", *flags, "revenue", "profit", "orders").groupBy("period", *dates, *flags).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(29,2)").alias("total_profit"),
        F.sum("orders").alias("orders"),
        F.sum("clients").alias("clients"),
    ).select(*CUBE_COLUMNS)


def kpi_dashboard_cube_job(spark: SparkSession, data_dir: str, start=MART_START, end=MART_END) -> DataFrame:
    """Write and return the aggregate table behind the dashboards, with all subtotals."""
    fact, clients, products = load_star(spark, data_dir)
    cube = dashboard_cube(clean_fact(fact, start, end), clients, products)
    return spark.read.parquet(replace_table(cube, table_folder(spark, "marts"), "mart_kpi_dashboard"))


# ---------------------------------------------------------------- retention


def retention_cohorts(mart: DataFrame) -> DataFrame:
    """Clients by the month of their first order, and how many of them order in each later month.

    Only one row per client and month reaches the window, so a client with very
    many orders costs no more than another.
    """
    month = F.trunc("transaction_date", "month")
    active = mart.groupBy("client_id", month.alias("order_month")).agg(F.sum("revenue").alias("revenue"))
    active = active.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("client_id")))
    cohorts = active.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_clients"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    # All clients of a cohort are active in its own month.
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_clients"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_clients", size).select(
        "cohort_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_clients",
        "active_clients",
        ratio_pct_half_up("active_clients", "cohort_clients", "decimal(5,2)", operand_scale=0).alias("retention_pct"),
        "revenue",
    )


def client_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each month's new clients that still orders in later months, and their revenue."""
    return retention_cohorts(mart_rows(spark, data_dir))
