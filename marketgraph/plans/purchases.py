"""What leads to purchases: the view that each one followed, and price drops of products that users like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.events import LIKE, PURCHASE, VIEW
from marketgraph.operators.asof import join_last_before
from marketgraph.operators.next_below import join_next_below
from marketgraph.sources.tables import market_events

PURCHASE_ATTRIBUTION_SQL = """
  WITH v AS (SELECT user_id, product_id, timestamp, min(seller_id) AS seller_id FROM market_events
             WHERE action_type = 'VUES' AND user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
       p AS (SELECT row_number() OVER () AS n, timestamp, user_id, product_id, seller_id FROM market_events
             WHERE action_type = 'ACHAT' AND user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL),
       b AS (SELECT p.n, max(v.timestamp) AS view_time FROM p JOIN v USING (user_id, product_id) WHERE v.timestamp <= p.timestamp GROUP BY p.n)
  SELECT p.timestamp, p.user_id, p.product_id, p.seller_id, b.view_time, v.seller_id AS view_seller_id
  FROM p LEFT JOIN b USING (n) LEFT JOIN v ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.timestamp = b.view_time
"""


PRICE_DROP_ALERTS_SQL = """
  WITH o AS (SELECT * FROM market_events WHERE timestamp IS NOT NULL AND product_id IS NOT NULL AND isfinite(price) AND price > 0),
       l AS (SELECT user_id, product_id, timestamp AS liked_at, min(price) AS liked_price FROM o WHERE user_id IS NOT NULL AND action_type = 'AIME'
             GROUP BY user_id, product_id, timestamp QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY timestamp DESC) = 1)
  SELECT l.*, min(o.timestamp) AS drop_at, min_by(o.price, (o.timestamp, o.price)) AS drop_price
  FROM l JOIN o ON o.product_id = l.product_id AND o.timestamp > liked_at AND o.price < liked_price GROUP BY ALL
"""


def attributed_purchases(events: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Each purchase with the buyer's last view of the product at or before it (view_time) and the seller seen then (view_seller_id).

    Of several views at that time, the smallest seller id counts. Both are null without such a view. Views of pairs that never
    led to a purchase, most of a crawler's, are dropped before anything is ordered.
    """
    keys = ["user_id", "product_id"]
    known = events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    bought = known.where(F.col("action_type") == PURCHASE).select("timestamp", *keys, "seller_id")
    views = known.where(F.col("action_type") == VIEW).join(bought.select(*keys).distinct(), keys, "left_semi")
    views = views.groupBy(*keys, "timestamp").agg(F.min("seller_id").alias("seller_id"))
    facts = views.select(*keys, "timestamp", F.struct("timestamp", "seller_id").alias("fact"))
    return join_last_before(bought, facts, keys, "timestamp", bucket_s).select(
        "timestamp", *keys, "seller_id", F.col("fact.timestamp").alias("view_time"), F.col("fact.seller_id").alias("view_seller_id"))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase of the log, credited to the buyer's last view of the product before it."""
    return attributed_purchases(market_events(spark, folder))


def price_drops(events: DataFrame) -> DataFrame:
    """Each user's latest like of a product (liked_at, liked_price) with the first cheaper offer after it (drop_at, drop_price).

    Any later event of the product is an offer, whoever acted. Events without a time, a product or a finite price above 0 don't count; likes that no
    cheaper offer followed are left out.
    """
    offers = events.where(F.col("timestamp").isNotNull() & F.col("product_id").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
    likes = offers.where((F.col("action_type") == LIKE) & F.col("user_id").isNotNull())
    last = F.max(F.struct("timestamp", (-F.col("price")).alias("less")))
    likes = likes.groupBy("user_id", "product_id").agg(last.alias("last")).select(
        "user_id", "product_id", F.col("last.timestamp").alias("timestamp"), (-F.col("last.less")).alias("price"))
    return join_next_below(likes, offers, "product_id", "timestamp", "price").where("next_time IS NOT NULL").select(
        "user_id", "product_id", F.col("timestamp").alias("liked_at"), F.col("price").alias("liked_price"),
        F.col("next_time").alias("drop_at"), F.col("next_value").alias("drop_price"))


def price_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Users to tell that a product they liked was offered for less than the price they saw."""
    return price_drops(market_events(spark, folder))
