"""Dimension joins.

The choice of join is Spark's: the planner broadcasts a side whose estimated
size (from file statistics) is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-checks with the real shuffle sizes, turning a
sort-merge join into a broadcast join or splitting skewed partitions when a
hot key makes one much larger than the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

def left_join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Left equi-join ``fact`` to the given ``columns`` of ``dim`` on ``keys``.

    Unmatched and NULL keys keep the fact row with NULL attributes; a key listed
    k times in the dimension yields k rows, as a plain left join does.
    """
    return fact.join(dim.select(*keys, *columns), list(keys), "left")
