"""Hard negatives against scoring every pair, and the curve and bounds they rest on."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from logweave.llm.hard_negatives import hilbert_position, mine_hard_negatives, score_bounds


def brute_force(rows):
    whole = [(i, [math.floor(256 * x) for x in v], (y + 1) % 10 if i % 7 == 0 else y) for i, v, y in rows
             if v and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, u, y in whole:
        if a % 100:
            continue
        scores = sorted((-sum(p * q for p, q in zip(u, v)), i, z) for i, v, z in whole if i != a and len(v) == len(u))
        for p, positive, _ in [s for s in scores if s[2] == y][:5]:
            near = [s for s in scores if s[2] != y and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def mined(table, **more):
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 100 == 0, label, **more).collect()))


def test_same_as_scoring_all_pairs(spark):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.15) for _ in range(16)] for _ in range(10)]
    vector = lambda y, n=16: [float(np.float32(c + rng.gauss(0, 0.1))) for c in centres[y][:n]]
    rows = [(i, vector(y := rng.randrange(10)), y) for i in range(3000)]
    rows += [(3000 + i, rows[5][1], i % 2) for i in range(600)]  # many equal vectors
    rows += [(4000 + i, vector(y := rng.randrange(10), 5), y) for i in range(300)]  # shorter ones
    rows += [(5000, None, 1), (5100, [], 1), (5200, [1.0, None], 1), (5300, [float("nan")] * 16, 1), (5400, vector(1), None), (5500, [float("inf")] * 16, 2)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, size string")
    want = brute_force(rows)
    assert len(want) > 1000
    assert mined(table, block_rows=64) == want
    assert mined(table, block_rows=100, anchor_rows=7) == want
    assert mined(table.limit(0)) == []


def test_large_components_stay_exact(spark):
    rows = [(i, [1e7 + i, float(i % 3), 3.0], i % 2) for i in range(300)]
    assert mined(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")) == brute_force(rows)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        place = hilbert_position(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_box():
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(-99, 99, (20, 6)), rng.integers(-99, 99, (50, 6))
    least, most = score_bounds(anchors, rows.min(0), rows.max(0))
    scores = anchors @ rows.T
    assert (least <= scores.min(1)).all() and (most >= scores.max(1)).all()
