"""Exact search against all scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from pxlake.llm import nearest


def plain(rows, best):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:best])]
    return sorted(out)


def test_best_matches(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 16)
    monkeypatch.setattr(nearest, "TILE_VECTORS", 50)
    monkeypatch.setattr(nearest, "TILE_QUERIES", 5)
    draw = np.random.default_rng(2)
    rows = [(i, np.float32(draw.normal(0, 0.4, 8)).tolist()) for i in range(260)]
    rows += [(i, [0.5] * 8) for i in range(300, 370)]
    rows += [(400, None), (401, [None] * 8), (402, [math.nan] * 8), (403, [math.inf] + [0.0] * 7), (None, [0.1] * 8),
             (420, [1.0, 2.0]), (421, [3.0, -900.0]), (440, []), (460, [0.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest.best_matches(nearest.whole_components(vectors), F.col("vec_id") % 20 == 0, 7).collect()
    assert sorted(map(tuple, got)) == plain(rows, 7)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.best_matches(nearest.whole_components(none), F.col("vec_id") % 20 == 0).count() == 0
