"""Hard negatives against plain inner products of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import spark
from vitrine.llm import negatives


def plain(rows, is_anchor):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in v])
            usable[i] = min(usable.get(i, row), row)
    out = []
    for a in filter(is_anchor, usable):
        label, own = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, (other, v) in usable.items() if i != a)
        for p_score, p, _ in [r for r in ranked if r[2]][:5]:
            fit = [(i, -s) for s, i, same in ranked if not same and 80 * -p_score <= 100 * -s <= 100 * -p_score]
            out += [(a, p, rank, i, -p_score, s) for rank, (i, s) in enumerate(fit[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8_000, 20_000), (3, 40)])
def test_equals_plain_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(negatives, "ROW_BLOCK", blocks[1])
    rng = random.Random(8)
    rows = [(i, [rng.choice([-2.5, -0.3, 0.0, 0.2, 0.9, 1.0]) + rng.random() / 4 for _ in range(11)], rng.randint(0, 3)) for i in range(300)]
    rows += [(1000 + i, rows[i % 3][1], i % 4) for i in range(40)]  # equal vectors under all labels
    rows += [(500, None, 1), (501, [1.0] * 11, None), (502, [float("nan")] + [0.0] * 10, 1), (503, [None] + [0.0] * 10, 1), (504, [float("inf")] * 11, 1), (None, [1.0] * 11, 1)]
    rows += [(505, [0.0] * 11, 2), (506, [0.5] * 4, 2), (507, [1.0] * 11, 9), rows[20], (20, [1.5] * 11, 0)]
    table = spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], "vec_id long, embedding array<float>, label int, counts string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, lambda i: i % 20 == 0)


def test_sums_are_exact_for_large_components():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**27), 2**27, (5, 13)), rng.integers(-(2**27), 2**27, (50, 13))
    assert (negatives.scores(a, negatives.bit_planes(b, 28)) == b @ a.T).all()


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect() == []
