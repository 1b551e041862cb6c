"""Attribution of purchases, price drops, communities and the core of the graph, against SQL and plain versions (all events are made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from marketgraph.operators.communities import communities
from marketgraph.plans import graph_analytics, purchases
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
COLUMNS = "timestamp timestamp, user_id string, product_id string, seller_id string, action_type string"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_attribution_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(purchases.purchase_attribution(spark, folder), duck_for(folder), purchases.PURCHASE_ATTRIBUTION_SQL)


def test_attribution_of_a_busy_user_does_not_depend_on_buckets(spark):
    draw = random.Random(2)
    rows = [(T0 + dt.timedelta(seconds=draw.randrange(9000)), draw.choice(["crawler"] * 9 + ["u"]), draw.choice("pq"), draw.choice(["s", "t", None]),
             "VUES" if draw.random() < 0.95 else "ACHAT") for _ in range(3000)]
    rows += [(T0 - dt.timedelta(days=400), "late", "p", None, "VUES"), (T0, "late", "p", "x", "ACHAT"), (T0, "late", "p", "x", "ACHAT"),
             (T0, "never", "p", None, "ACHAT"), (None, "u", "p", "s", "ACHAT"), (T0, None, "p", "s", "VUES")]
    views: dict = {}
    for t, user, product, seller, action in rows:
        if t and user and action == "VUES":
            views.setdefault((user, product), {}).setdefault(t, []).append(seller)
    expected = []
    for t, user, product, seller, action in rows:
        if t and action == "ACHAT":
            own = views.get((user, product), {})
            seen = max((v for v in own if v <= t), default=None)
            expected.append((t, user, product, seller, seen, min((s for s in own.get(seen, []) if s), default=None)))
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    for bucket in (60, 3600):
        found = [(utc(r[0]), *r[1:4], utc(r[4]), r[5]) for r in purchases.attributed_purchases(table, bucket).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def plain_communities(edges: list[tuple], rounds: int) -> dict:
    edges = [e for e in edges if None not in e and e[0] != e[1]]
    labels, targets = {v: v for e in edges for v in e}, {b for _, b in edges}
    for _ in range(rounds):
        for side in (True, False):
            votes = {v: Counter() for v in labels}
            for a, b in edges:
                votes[a][labels[b]] += 1
                votes[b][labels[a]] += 1
            labels |= {v: min(c, key=lambda x: (-c[x], x)) for v, c in votes.items() if (v in targets) == side}
    return labels


def test_communities_equal_a_plain_version(spark):
    draw = random.Random(3)
    edges = [(f"u{draw.randrange(40)}", f"p{draw.randrange(12)}") for _ in range(150)]
    edges += [("busy", f"p{i % 12}") for i in range(200)] + [("p1", "p2"), ("p3", "p3"), ("alone", "é"), (None, "p1"), ("u1", None), ("p1", "u1")]
    for rounds in (1, 5):
        expected = plain_communities(edges, rounds)
        sizes = Counter(expected.values())
        found = communities(spark.createDataFrame(edges, "src string, dst string"), rounds).collect()
        assert {r["id"]: (r["community"], r["size"]) for r in found} == {v: (c, sizes[c]) for v, c in expected.items()} and len(found) == len(expected)


def test_communities_of_the_log(spark, tiny_dir):
    con = duck_for(tiny_dir)
    edges = con.execute("SELECT user_id, product_id FROM market_events WHERE action_type = 'ACHAT'").fetchall()
    found = graph_analytics.buyer_communities(spark, tiny_dir).collect()
    assert {r["id"]: r["community"] for r in found} == plain_communities(edges, 5)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_price_drops_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(purchases.price_drop_alerts(spark, folder), duck_for(folder), purchases.PRICE_DROP_ALERTS_SQL)


def test_price_drops_reach_over_years_and_before_1970(spark):
    day = lambda n, s=0: T0 + dt.timedelta(days=n, seconds=s)
    rows = [(day(0), "u", "p", "AIME", 9.0), (day(0, 1), "x", "p", "VUES", 9.0), (day(0), "x", "p", "VUES", 1.0), (day(900, 5), "x", "p", None, 8.0), (day(900, 7), "x", "p", None, 7.0),
            (day(-30_000), "old", "q", "AIME", 5.0), (day(-29_999), None, "q", "VUES", 4.0), (day(-29_999), None, "q", "VUES", 3.0),
            (day(0), "none", "r", "AIME", 5.0), (day(1), None, "r", "VUES", float("nan")), (day(1), None, "r", "VUES", -1.0)]
    events = spark.createDataFrame(rows, "timestamp timestamp, user_id string, product_id string, action_type string, price double")
    found = {r["user_id"]: (r["drop_at"].astimezone(dt.timezone.utc), r["drop_price"]) for r in purchases.price_drops(events).collect()}
    assert found == {"u": (day(900, 5), 8.0), "old": (day(-29_999), 3.0)}


def plain_core(links: set[tuple], k: int) -> dict:
    while True:
        partners = Counter(("User", a) for a, _ in links) + Counter(("Product", b) for _, b in links)
        left = {(a, b) for a, b in links if partners["User", a] >= k and partners["Product", b] >= k}
        if left == links:
            return dict(partners)
        links = left


@pytest.mark.parametrize("k", [5, 12, 1000])
def test_core_equals_a_plain_version(spark, tiny_dir, k):
    edges = duck_for(tiny_dir).execute("""SELECT DISTINCT user_id, product_id FROM market_events
        WHERE action_type IN ('VUES', 'AIME', 'ACHAT') AND user_id IS NOT NULL AND product_id IS NOT NULL""").fetchall()
    found = graph_analytics.interaction_core(spark, tiny_dir, k).collect()
    assert {(r["type"], r["id"]): r["partners"] for r in found} == plain_core(set(edges), k)


def test_offers_are_not_repeated_to_find_price_drops(spark, tiny_dir):
    assert "Generate" not in purchases.price_drop_alerts(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
