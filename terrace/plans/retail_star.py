"""The retail star schema: one sales fact with customer, product, place and date dimensions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import date_parts, month_name
from terrace.plans.retail import retail_silver_job
from terrace.session import run_folder
from terrace.sinks.tables import replace_table

log = logging.getLogger(__name__)

DIMENSIONS = {
    "customer": ("customer_id", "customer_name", "segment"),
    "product": ("product_id", "product_name", "category", "sub_category"),
    "place": ("country", "region", "state", "city", "postal_code"),
}
FACT_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_key", "product_key", "place_key",
    "sales", "quantity", "discount", "profit",
)


@dataclass
class StarSchema:
    sales: DataFrame
    dimensions: dict[str, DataFrame]


def write_dimension(silver: DataFrame, root: str, name: str) -> DataFrame:
    """One row for each distinct combination of the dimension's columns, NULLs equal, with its key.

    The key is the row's place in the task that writes it, together with the
    task's number: unique without a sort or a hash that could collide. It holds
    from the moment that it is written, so every later step reads the table.
    """
    rows = silver.select(*DIMENSIONS[name]).distinct()
    keyed = rows.select(F.monotonically_increasing_id().alias(f"{name}_key"), "*")
    return silver.sparkSession.read.parquet(replace_table(keyed, root, f"dim_retail_{name}"))


def build_star_schema(silver: DataFrame, root: str) -> StarSchema:
    """Write the four dimensions and the sales fact of retail ``silver`` under ``root``."""
    spark = silver.sparkSession
    silver = silver.withColumns({c: F.col(c).cast("date") for c in ("order_date", "ship_date")})
    dimensions = {name: write_dimension(silver, root, name) for name in DIMENSIONS}
    dates = silver.select(F.explode(F.array("order_date", "ship_date")).alias("date")).where("date is not null").distinct()
    dates = dates.withColumns({**date_parts("date"), "month_name": month_name("date")})
    dimensions["date"] = spark.read.parquet(replace_table(dates, root, "dim_retail_date"))
    sales = silver
    for name, columns in DIMENSIONS.items():
        rows = dimensions[name].select(F.col(f"{name}_key"), *[F.col(c).alias(f"_{c}") for c in columns])
        sales = sales.join(rows, [sales[c].eqNullSafe(rows[f"_{c}"]) for c in columns]).drop(*rows.columns[1:])
    fact = spark.read.parquet(replace_table(sales.select(*FACT_COLUMNS), root, "fact_retail_sales"))
    log.info("retail star schema: %d sales, %s", fact.count(), {name: rows.count() for name, rows in dimensions.items()})
    return StarSchema(fact, dimensions)


def retail_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact of the star schema built from the cleaned retail orders."""
    return build_star_schema(retail_silver_job(spark, data_dir), run_folder(spark, "retail_star")).sales
