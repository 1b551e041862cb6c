"""Recommendations: better than the most bought products on later purchases, and equal to scoring every product (users are made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketgraph.plans import recommendations
from marketgraph.sources.tables import market_events

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
COLUMNS = "timestamp timestamp, user_id string, product_id string, product_cat string, action_type string"


def hits(found: list, later: list[tuple]) -> tuple[int, int]:
    """How many of the later purchases (user, product) were recommended, and how many users there are."""
    lists = defaultdict(set)
    for r in found:
        lists[r["user_id"]].add(r["product_id"])
    return sum(product in lists[user] for user, product in later), len(lists)


def test_beats_most_bought_where_users_have_tastes(spark):
    draw, rows = random.Random(4), []
    for user in range(300):
        liked = draw.sample(range(8), 2)
        for _ in range(20):
            category = draw.choice(liked) if draw.random() < 0.8 else draw.randrange(8)
            product = min(int(draw.expovariate(0.15)), 39)
            rows.append((T0 + dt.timedelta(seconds=draw.randrange(80_000)), f"u{user}", f"p{category}-{product}", f"c{category}", draw.choice(["VUES", "VUES", "AIME", "ACHAT"])))
    rows += [(T0, "crawler", f"p{c}-39", f"c{c}", "VUES") for c in range(8) for _ in range(500)] + [(None, "u1", None, None, "ACHAT"), (T0, "odd", "no category", None, "ACHAT")]
    cut = T0 + dt.timedelta(seconds=60_000)
    early = [r for r in rows if r[0] and r[0] < cut]
    later = [r[1:3] for r in rows if r[0] and r[0] >= cut and r[4] == "ACHAT"]
    found = recommendations.recommend(spark.createDataFrame(early, COLUMNS)).collect()
    popular = {p for p, _ in Counter(r[2] for r in early if r[4] == "ACHAT").most_common(10)}
    right, users = hits(found, later)
    assert right > 1.3 * sum(p in popular for _, p in later)
    assert users == len({r[1] for r in early}) and len(found) == 10 * users

    # All products scored for a user give the same list as the few that are looked at.
    every = recommendations.recommend(spark.createDataFrame(early, COLUMNS), k=1000).where("rank <= 10").collect()
    key = lambda r: (r["user_id"], r["rank"], r["product_id"], pytest.approx(r["score"]))
    assert sorted(map(key, every), key=lambda x: x[:2]) == sorted(((r["user_id"], r["rank"], r["product_id"], r["score"]) for r in found), key=lambda x: x[:2])


def test_is_no_worse_than_most_bought_on_the_log(spark, small_dir):
    events = market_events(spark, small_dir).where("timestamp IS NOT NULL")
    cut = F.lit(T0 + dt.timedelta(hours=16))
    found = recommendations.recommend(events.where(F.col("timestamp") < cut)).collect()
    bought = events.where("action_type = 'ACHAT' AND user_id IS NOT NULL AND product_id IS NOT NULL")
    known = {r["user_id"] for r in found}
    later = [tuple(r) for r in bought.where(F.col("timestamp") >= cut).select("user_id", "product_id").collect() if r[0] in known]
    top = bought.where(F.col("timestamp") < cut).groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(10).collect()
    popular = {r["product_id"] for r in top}
    right, plain = hits(found, later)[0], sum(p in popular for _, p in later)
    assert right >= 0.95 * plain > 0


def test_empty_log(spark):
    assert recommendations.recommend(spark.createDataFrame([], COLUMNS)).collect() == []


def test_candidates_are_neither_shuffled_nor_sorted_as_rows(spark, tiny_dir):
    plan = recommendations.recommend(market_events(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Generate posexplode" in plan and not {"Exchange", "Sort"} & set(plan.split("Generate posexplode")[0].replace("[", " ").split())
