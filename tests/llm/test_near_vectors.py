"""Near-duplicate vectors against a comparison of all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from marketgraph.llm.near_vectors import MultiIndex, directions, near_vectors

COLUMNS = "vec_id long, embedding array<float>, node long, copies long, id string"


def plain_links(vectors: list, threshold: float = 0.95) -> list[set[int]]:
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]
    unit = directions(np.array([vectors[i] for i in usable], np.float32).astype(float))
    near, links = unit @ unit.T >= threshold, [set() for _ in vectors]
    for a, i in enumerate(usable):
        links[i] = {usable[b] for b in np.flatnonzero(near[a])} - {i}
    return links


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(300, 8))
    hot = base[0] + draw.normal(size=(250, 8)) * 0.25  # a large group of which not all are linked directly
    vectors = [*base.tolist(), *hot.tolist(), *(base[:40] * 3).tolist(), *[base[1].tolist()] * 30, (base[2] * 1e20).tolist(), (base[2] * 1e-20).tolist()]
    vectors += [None, [], [0.0] * 8, [1.0] * 7, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7], [-0.0, *[1.0] * 7], [0.0, *[1.0] * 7]]
    ids = draw.permutation(len(vectors)).tolist()
    rows = spark.createDataFrame([(i, v, None, None, None) for i, v in zip(ids, vectors)], COLUMNS).repartition(4)
    links = plain_links(vectors)
    for blocks in ({}, {"cell": 60, "block": 50, "recall": 1.0}):
        found = {r["vec_id"]: r for r in near_vectors(rows, **blocks).collect()}
        assert len(found) == len(vectors)
        for at, others in enumerate(links):
            reached, todo = {at}, [at]
            while todo:
                new = links[todo.pop()] - reached
                reached |= new
                todo += new
            r, least = found[ids[at]], min(ids[i] for i in reached)
            assert (r["n_links"], r["component_id"], r["kept"]) == (len(others), least, least == ids[at])


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    one, two = [1.0, 0.0], [0.0, 1.0]
    assert near_vectors(spark.createDataFrame([], COLUMNS)).count() == 0
    assert [tuple(r) for r in near_vectors(spark.createDataFrame([(3, None, None, None, None)], COLUMNS)).collect()] == [(3, 0, 3, True)]
    rows = spark.createDataFrame([(1, one), (1, one), (None, one), (None, two)], "vec_id long, embedding array<float>")
    found = sorted((tuple(r) for r in near_vectors(rows).collect()), key=str)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True)], key=str)


def test_visited_cells_hold_the_wanted_share_of_partners():
    draw = np.random.default_rng(2)
    x = directions(draw.normal(size=(20_000, 64)))
    index = MultiIndex.fit(x[:10_000], 100, 0.95, 0.999)
    own = x[10_000:12_000]
    away = draw.normal(size=own.shape)
    away = directions(away - (away * own).sum(1)[:, None] * own)
    row, cell = index.visits(own)
    one, two = (d.argmin(1) for d in index.halves(0.95 * own + (1 - 0.95 ** 2) ** 0.5 * away))
    home = one * len(index.second) + two
    assert np.isin(np.arange(2000) * 100 + home, row * 100 + cell).mean() > 0.99
    assert len(row) < 0.25 * 100 * 2000 and (np.bincount(row) > 0).all()
    assert len(np.unique(row * 100 + cell)) == len(row)
