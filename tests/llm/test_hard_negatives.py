"""Hard negatives against plain scoring of all rows, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketgraph.llm.hard_negatives import Codes, hard_negatives, rotation

COLUMNS = "vec_id long, embedding array<float>, label int, row long, anchor string, id long, ranges int"


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int).tolist())
              for i, v, label in rows if label is not None and v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    out, late = set(), lambda i: (i is None, i)
    for at, (i, label, v) in enumerate(usable):
        if i is None or i % every:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), late(j), n, other) for n, (j, other, w) in enumerate(usable) if n != at), key=lambda s: s[:3])
        for score, (_, j), _, _ in [s for s in scored if s[3] == label][:5]:
            hard = [s for s in scored if s[3] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out |= {(i, j, rank, s[1][1], -score, -s[0]) for rank, s in enumerate(hard, 1)}
    return out


def test_negatives_equal_plain_scoring(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(400, 6)).round(1)  # rounded, so that many scores tie
    rows = [(i, v, int(draw.integers(0, 3))) for i, v in enumerate(x.tolist())]
    rows += [(1000 + i, x[0].tolist(), 1) for i in range(30)]
    rows += [(500, None, 1), (510, x[1].tolist(), None), (520, [None] * 6, 1), (530, [float("nan")] * 6, 1), (540, [float("inf")] * 6, 1), (550, [1.0], 1),
             (560, [], 1), (570, [0.0] * 6, 1), (580, x[2].tolist(), 77), (None, x[3].tolist(), 1)]
    table = spark.createDataFrame([(*r, *[None] * 4) for r in rows], COLUMNS).repartition(4)
    wanted = plain_negatives(rows, 10)
    for sizes in ({}, {"chunk": 60, "party": 7}):
        found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes).collect()]
        assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 500


def test_empty_tables_and_repeated_anchors(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    rows = spark.createDataFrame([(10, [1.0, 0.0], 1), (10, [1.0, 0.0], 1), (3, [0.5, 1.0], 2)], "vec_id long, embedding array<float>, label int")
    found = sorted(tuple(r) for r in hard_negatives(rows, F.col("vec_id") % 10 == 0).collect())
    assert found == [(10, 10, 1, 3, 65536, 32768)] * 2


def test_intervals_hold_the_exact_products_and_are_narrow():
    draw = np.random.default_rng(6)
    for size in (3, 64, 100):
        x = np.floor(256 * draw.normal(size=(500, size)) / size ** 0.5)
        turn = rotation(-(-size // 64) * 64)
        codes = Codes.of(x, turn)
        for anchor in x[:20]:
            low, high = codes.intervals(anchor, turn)
            assert (low <= x @ anchor).all() and (x @ anchor <= high).all()
            assert (high - low).mean() < 0.5 * np.linalg.norm(anchor) * 256
