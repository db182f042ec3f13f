import math

import numpy as np
import pytest

from terrace.llm import hard_negatives
from terrace.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, slot int"


def brute_force(rows, every):
    usable = [
        (i, label, np.floor(np.array(v, float) * 256).astype(int))
        for i, label, v in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        others = sorted((-int(v @ vector), i, other) for i, other, v in usable if i != anchor)
        for below, positive, _ in [o for o in others if o[2] == label][:5]:
            near = [o for o in others if o[2] != label and 50 * -below <= 100 * -o[0] <= 95 * -below][:3]
            found += [(anchor, positive, rank, i, -below, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


def vectors(seed, n=400, dims=6):
    """Made-up vectors on a coarse grid, so that many scores are equal."""
    r = np.random.default_rng(seed)
    values = r.integers(-3, 9, (n, dims)) / 8
    return [(i, int(r.integers(0, 4)), v.tolist()) for i, v in enumerate(values)]


@pytest.mark.parametrize("anchors_at_once", [100_000, 7])
def test_matches_all_scores_sorted(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "_ANCHORS", anchors_at_once)
    rows = vectors(1)
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    rows += [(1000 + 20 * i, 1, v) for i, v in enumerate(odd)] + [(2000, None, rows[0][2]), (2020, 9, rows[0][2]), (2040, 0, [-1.0] * 6), (2060, 0, [0.0] * 6)]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in mine_negatives(df, anchor_every=20).collect())
    assert got == brute_force(rows, 20) and len(got) > 200


def test_repeated_ids_other_lengths_and_empty_tables(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_negatives(spark.createDataFrame([(0, 1, [1.0], 0, 0)], SCHEMA)).count() == 0
    rows = [(0, 1, [1.0, 1.0]), (0, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0, 5.0]), (2, 2, [1.5]), (3, 2, []), (None, 2, [1.5])]
    got = mine_negatives(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 2 * 256**2, 256 * 384)]
