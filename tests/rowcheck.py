"""Row comparison helpers shared by the test suites."""

import datetime as dt
import math
import os
from decimal import Decimal

TABLES = (
    "fact_transactions",
    "source_transactions",
    "dim_clients",
    "dim_products",
    "account_changes",
    "account_extracts",
    "accounts_silver",
    "retail_orders",
    "table_specs",
    "load_runs",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def register_views(con, directory: str) -> None:
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{path}')")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (1, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, str(v))
    return (1, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = spark_df.collect()
    if columns is not None:
        assert spark_df.columns == list(columns)
    got_n = normalized(tuple(r) for r in got)
    exp_n = normalized(duck_rows)
    assert len(got_n) == len(exp_n), f"row count {len(got_n)} != {len(exp_n)}"
    for a, b in zip(got_n, exp_n):
        assert a == b, f"first difference:\n spark {a}\n duck  {b}"
