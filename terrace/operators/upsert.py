"""Key-based upsert of a batch into a table (SQL ``MERGE`` semantics on plain files).

Rules:

* One batch row wins per key (``keep_greatest_per_key`` with the recency
  columns first).
* Every target row with the winner's key is replaced by the winner, so a key
  stored k times stays stored k times; keys new to the target are inserted
  once.
* A NULL in any key column never matches: every such batch row is inserted.
* Nothing is deleted; target rows whose key is absent from the batch stay.

The winners are persisted because the plan uses them twice (update and
insert).  Spark picks the joins from the size of the winners in bytes: a small
batch is broadcast and the target is never shuffled, a large one is joined by
a shuffle on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.clean import keep_greatest_per_key

_MATCH = "_batch_row"


def _all_keys_present(keys: Sequence[str], prefix: str = "") -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{prefix}{k}").isNotNull()
    return cond


def batch_winners(batch: DataFrame, keys: Sequence[str], recency: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL key: latest by ``recency``, ties by the greatest remaining columns."""
    return keep_greatest_per_key(batch.filter(_all_keys_present(keys)), keys, first=list(recency))


@dataclass
class UpsertPlan:
    """The merged table plus the intermediate results cached for it; call ``release`` after writing."""

    result: DataFrame
    cached: list = field(default_factory=list)

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def plan_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = (),
    cache_winners: bool = True,
) -> UpsertPlan:
    """The target after merging ``batch`` on ``keys`` (see the module rules).

    The batch must carry every target column; extra batch columns are ignored.
    With ``cache_winners`` the winners are computed once.
    """
    keys = list(keys)
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks target columns: {missing}")
    batch = batch.select(*target.columns)
    winners = batch_winners(batch, keys, recency)
    null_keyed = batch.filter(~_all_keys_present(keys))
    cached = []
    if cache_winners:
        winners = winners.persist()
        cached.append(winners)
    merged = _merged(target, winners, keys)
    return UpsertPlan(merged.unionByName(null_keyed), cached)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = (),
) -> DataFrame:
    """The target after merging ``batch`` on ``keys``, as one lazy plan (nothing cached)."""
    return plan_upsert(target, batch, keys, recency, cache_winners=False).result


def _merged(target: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    cols = target.columns
    side = winners.select(*[F.col(c).alias(f"_w_{c}") for c in cols]).withColumn(_MATCH, F.lit(True))
    cond = [target[k] == side[f"_w_{k}"] for k in keys]
    updated = target.join(side, cond, "left").select(
        *[F.when(F.col(_MATCH), F.col(f"_w_{c}")).otherwise(target[c]).alias(c) for c in cols]
    )
    matched_keys = target.select(*keys).join(winners.select(*keys), keys, "left_semi").distinct()
    inserted = winners.join(matched_keys, keys, "left_anti")
    return updated.unionByName(inserted)
