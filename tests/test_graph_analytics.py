"""Components and PageRank against brute-force versions on small graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketgraph.operators.components import connected_components
from marketgraph.operators.pagerank import pagerank
from marketgraph.operators.spread import join_facts
from marketgraph.plans import graph_analytics as ga
from marketgraph.operators import graph as g
from marketgraph.sources.tables import market_events


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_components_on_a_chain_and_isolated_vertices(spark):
    ids = [f"v{i:02d}" for i in range(20)] + ["lonely"]
    chain = [(f"v{i:02d}", f"v{i + 1:02d}") for i in range(0, 9)] + [("v15", "v12"), ("v12", "v19"), ("v19", "v15"),
                                                                      ("v13", "v13")]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(chain + chain, "src string, dst string")
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(v, e).collect()}
    assert got == _union_find(ids, chain)


def test_components_match_union_find_on_events(spark, odd_dir):
    events = market_events(spark, odd_dir)
    ids = [r[0] for r in g.vertex_ids(events).collect()]
    edges = [(r[0], r[1]) for r in g.graph_edges(events).select("src", "dst").collect()]
    got = {r["id"]: (r["component"], r["size"]) for r in ga.connected_components(spark, odd_dir).collect()}
    assert got == _union_find(ids, edges)


def _pagerank_exact(ids, edges, d=0.85):
    idx = {v: i for i, v in enumerate(sorted(ids))}
    n = len(idx)
    w = np.zeros((n, n))
    for s, t in edges:
        w[idx[s], idx[t]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        if out[i] > 0:
            m[:, i] = w[i] / out[i]
        else:
            m[:, i] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_matches_linear_solve(spark, tiny_dir):
    events = market_events(spark, tiny_dir)
    ids = [r[0] for r in g.vertex_ids(events).collect()]
    edges = [(r[0], r[1]) for r in g.graph_edges(events).select("src", "dst").collect()]
    exact = _pagerank_exact(ids, edges)
    got = {r["id"]: r["rank"] for r in ga.product_pagerank(spark, tiny_dir).collect()}
    assert set(got) == set(exact)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-3 * v


def test_pagerank_with_cycle(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    ids = ["a", "b", "c", "d", "e"]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["rank"] for r in pagerank(v, e).collect()}
    exact = _pagerank_exact(ids, edges)
    for k, val in exact.items():
        assert abs(got[k] - val) <= 1e-4 * val


def test_a_hot_key_is_split_where_it_meets_its_fact(spark):
    rows = spark.range(200_000).selectExpr("if(id % 4 = 0, id, -1) AS k", "id AS v")
    facts = rows.groupBy("k").agg(F.min("v").alias("least"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    old = {c: spark.conf.get(c, None) for c in conf}
    try:
        for c, v in conf.items():
            spark.conf.set(c, v)
        joined = join_facts(rows.repartition(8), facts, ["k"])
        found = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for c, v in old.items():
            spark.conf.unset(c) if v is None else spark.conf.set(c, v)
    assert sorted((r["v"], r["least"]) for r in found) == [(v, v if v % 4 == 0 else 1) for v in range(200_000)]
    assert "skew=true" in plan and "Generate" not in plan
