"""Activity reports over the event log: time windows, funnels, profiles and top lists.

Every report is one or two aggregations with map-side partial aggregation,
so a hot account (a crawler with a large share of all rows) is combined inside
each map task before the shuffle.  Distinct counts are planned by Spark in two
phases (first on the group and the counted id), never by collecting sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgraph.functions.events import (
    LIKE, LOG_FIELDS, PURCHASE, VIEW, is_interaction, utc_day, utc_hour,
)
from marketgraph.operators import windows as w
from marketgraph.operators.ranking import top_k, top_k_per_group
from marketgraph.sources.tables import market_events

# Sliding 60 s windows every 30 s: each timestamp lies in the windows that start
# at its 30 s bucket and at the bucket before.
_SLIDING_SQL = """
  WITH t AS (SELECT epoch_us(timestamp) AS us, action_type, user_id FROM market_events
             WHERE timestamp IS NOT NULL),
       b AS (SELECT us - ((us % 30000000) + 30000000) % 30000000 AS s0, action_type, user_id FROM t),
       w AS (SELECT s0 AS ws, action_type, user_id FROM b
             UNION ALL SELECT s0 - 30000000, action_type, user_id FROM b)
"""

WINDOW_ACTION_COUNTS_SQL = _SLIDING_SQL + """
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
         action_type, count(*) AS event_count
  FROM w GROUP BY ws, action_type
"""

WINDOW_DISTINCT_USERS_SQL = _SLIDING_SQL + """
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
         action_type, count(DISTINCT user_id) AS users
  FROM w WHERE user_id IS NOT NULL GROUP BY ws, action_type
"""

TUMBLING_ACTION_COUNTS_SQL = """
  WITH t AS (SELECT epoch_us(timestamp) AS us, action_type FROM market_events WHERE timestamp IS NOT NULL)
  SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end,
         action_type, count(*) AS event_count
  FROM (SELECT us - ((us % 3600000000) + 3600000000) % 3600000000 AS h, action_type FROM t) x
  GROUP BY h, action_type
"""

PURCHASE_EVENTS_SQL = "SELECT * FROM market_events WHERE action_type = 'ACHAT'"

HOURLY_CATEGORY_ACTIVITY_SQL = """
  SELECT date_trunc('hour', timestamp) AS hour, product_cat, count(*) AS events,
         count(*) FILTER (WHERE action_type = 'VUES') AS views,
         count(*) FILTER (WHERE action_type = 'AIME') AS likes,
         count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
         count(DISTINCT user_id) AS users
  FROM market_events WHERE timestamp IS NOT NULL AND product_cat IS NOT NULL
  GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = """
  WITH r AS (SELECT CAST(timestamp AS DATE) AS day, action_type, user_id FROM market_events
             WHERE timestamp IS NOT NULL AND user_id IS NOT NULL)
  SELECT day, 'ALL' AS action_type, count(DISTINCT user_id) AS users FROM r GROUP BY day
  UNION ALL
  SELECT day, action_type, count(DISTINCT user_id) FROM r
  WHERE action_type IN ('VUES', 'AIME', 'ACHAT') GROUP BY day, action_type
"""

CITY_ACTIVITY_COUNTS_SQL = """
  SELECT user_city, action_type, count(*) AS events, count(DISTINCT user_id) AS users
  FROM market_events WHERE user_city IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_REVENUE_SQL = """
  SELECT product_cat, count(*) AS purchases, count(price) AS priced, sum(price) AS revenue,
         sum(price) / nullif(count(price), 0) AS avg_price
  FROM market_events WHERE action_type = 'ACHAT' AND product_cat IS NOT NULL GROUP BY 1
"""

TOP_VIEWED_PRODUCTS_SQL = """
  SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views, viewers
  FROM (SELECT product_id, count(*) AS views, count(DISTINCT user_id) AS viewers FROM market_events
        WHERE product_id IS NOT NULL AND action_type = 'VUES' GROUP BY 1) p
  ORDER BY views DESC, product_id LIMIT 10
"""

TOP_SELLERS_BY_PURCHASES_SQL = """
  SELECT CAST(row_number() OVER (ORDER BY purchases DESC, seller_id) AS INTEGER) AS rank,
         seller_id, purchases, buyers, revenue
  FROM (SELECT seller_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
        FROM market_events WHERE seller_id IS NOT NULL AND action_type = 'ACHAT' GROUP BY 1) s
  ORDER BY purchases DESC, seller_id LIMIT 10
"""

HOURLY_TOP_PRODUCTS_SQL = """
  SELECT hour, rank, product_id, events FROM (
    SELECT hour, product_id, events,
           CAST(row_number() OVER (PARTITION BY hour ORDER BY events DESC, product_id) AS INTEGER) AS rank
    FROM (SELECT date_trunc('hour', timestamp) AS hour, product_id, count(*) AS events FROM market_events
          WHERE timestamp IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2) c) r
  WHERE rank <= 3
"""

CONVERSION_BY_CATEGORY_SQL = """
  WITH u AS (SELECT product_cat, user_id,
                    bool_or(action_type = 'VUES') AS v, bool_or(action_type = 'AIME') AS l,
                    bool_or(action_type = 'ACHAT') AS b
             FROM market_events WHERE user_id IS NOT NULL AND product_cat IS NOT NULL GROUP BY 1, 2)
  SELECT product_cat, count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE l) AS likers,
         count(*) FILTER (WHERE b) AS buyers, count(*) FILTER (WHERE v AND b) AS viewer_buyers,
         CAST(count(*) FILTER (WHERE v AND b) AS DOUBLE) / nullif(count(*) FILTER (WHERE v), 0) AS conversion
  FROM u GROUP BY 1
"""

USER_PRODUCT_FUNNEL_SQL = """
  SELECT user_id, product_id, views, likes, purchases, first_view, first_purchase,
         coalesce(first_view <= first_purchase, false) AS bought_after_view
  FROM (SELECT user_id, product_id,
               count(*) FILTER (WHERE action_type = 'VUES') AS views,
               count(*) FILTER (WHERE action_type = 'AIME') AS likes,
               count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
               min(timestamp) FILTER (WHERE action_type = 'VUES') AS first_view,
               min(timestamp) FILTER (WHERE action_type = 'ACHAT') AS first_purchase
        FROM market_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2) f
  WHERE views + likes + purchases > 0
"""

USER_ACTIVITY_PROFILE_SQL = """
  SELECT user_id, count(*) AS events,
         count(*) FILTER (WHERE action_type = 'VUES') AS views,
         count(*) FILTER (WHERE action_type = 'AIME') AS likes,
         count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
         count(DISTINCT product_id) AS products, count(DISTINCT seller_id) AS sellers,
         min(timestamp) AS first_seen, max(timestamp) AS last_seen,
         (SELECT c.user_city FROM market_events c
           WHERE c.user_id = e.user_id AND c.timestamp IS NOT NULL AND c.user_city IS NOT NULL
           ORDER BY c.timestamp DESC, c.user_city LIMIT 1) AS last_city
  FROM market_events e WHERE user_id IS NOT NULL GROUP BY user_id
"""

PRODUCT_ACTIVITY_PROFILE_SQL = """
  SELECT product_id, count(*) AS events,
         count(*) FILTER (WHERE action_type = 'VUES') AS views,
         count(*) FILTER (WHERE action_type = 'AIME') AS likes,
         count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
         count(DISTINCT user_id) AS users, count(DISTINCT seller_id) AS sellers,
         (SELECT c.product_cat FROM market_events c
           WHERE c.product_id = e.product_id AND c.product_cat IS NOT NULL
           GROUP BY c.product_cat ORDER BY count(*) DESC, c.product_cat LIMIT 1) AS main_category,
         min(price) AS min_price, max(price) AS max_price
  FROM market_events e WHERE product_id IS NOT NULL GROUP BY product_id
"""

SELLER_CATALOG_SIZE_SQL = """
  WITH p AS (SELECT seller_id, product_id, count(*) AS n FROM market_events
             WHERE seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
       s AS (SELECT product_id, count(*) AS sellers FROM p GROUP BY 1)
  SELECT seller_id, count(*) AS products, count(*) FILTER (WHERE sellers = 1) AS exclusive,
         sum(n) AS events
  FROM p JOIN s USING (product_id) GROUP BY 1
"""

SELLER_ACTIVITY_PROFILE_SQL = """
  SELECT seller_id, count(DISTINCT product_id) AS products, count(*) AS events,
         count(*) FILTER (WHERE action_type = 'VUES') AS views,
         count(*) FILTER (WHERE action_type = 'AIME') AS likes,
         count(*) FILTER (WHERE action_type = 'ACHAT') AS purchases,
         count(DISTINCT user_id) FILTER (WHERE action_type = 'ACHAT') AS buyers,
         sum(price) FILTER (WHERE action_type = 'ACHAT') AS revenue,
         min(timestamp) AS first_seen, max(timestamp) AS last_seen
  FROM market_events WHERE seller_id IS NOT NULL GROUP BY seller_id
"""


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def _action_counts():
    a = F.col("action_type")
    return [_count_if(a == VIEW).alias("views"), _count_if(a == LIKE).alias("likes"),
            _count_if(a == PURCHASE).alias("purchases")]


def window_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per action in sliding one-minute windows every thirty seconds."""
    return w.window_action_counts(market_events(spark, folder))


def tumbling_action_counts(spark: SparkSession, folder: str, length_s: int = 3600) -> DataFrame:
    """Events per action in fixed, non-overlapping windows (one hour by default)."""
    return w.window_action_counts(market_events(spark, folder), size_s=length_s, slide_s=None)


def window_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per sliding one-minute window and action."""
    return w.window_distinct_users(market_events(spark, folder))


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events whose action is exactly the purchase code, all columns."""
    events = market_events(spark, folder)
    return events.where(F.col("action_type") == PURCHASE).select(*LOG_FIELDS)


def hourly_category_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Views, likes, purchases, events and distinct users per UTC hour and category."""
    ev = market_events(spark, folder).where(F.col("timestamp").isNotNull() & F.col("product_cat").isNotNull())
    return (ev.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "product_cat")
            .agg(F.count("*").alias("events"), *_action_counts(), F.countDistinct("user_id").alias("users"))
            .select("hour", "product_cat", "events", "views", "likes", "purchases", "users"))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC day, overall ('ALL') and per recognised action."""
    ev = market_events(spark, folder).where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    action = F.col("action_type")
    tags = F.array(F.lit("ALL"), F.when(is_interaction(action), action))
    return (ev.select(utc_day(F.col("timestamp")).alias("day"), "user_id", F.explode(tags).alias("action_type"))
            .where(F.col("action_type").isNotNull())
            .groupBy("day", "action_type").agg(F.countDistinct("user_id").alias("users")))


def city_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per user city and action."""
    ev = market_events(spark, folder).where(F.col("user_city").isNotNull())
    return ev.groupBy("user_city", "action_type").agg(
        F.count("*").alias("events"), F.countDistinct("user_id").alias("users"))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase count and value per category."""
    ev = market_events(spark, folder).where((F.col("action_type") == PURCHASE) & F.col("product_cat").isNotNull())
    agg = ev.groupBy("product_cat").agg(
        F.count("*").alias("purchases"), F.count("price").alias("priced"), F.sum("price").alias("revenue"))
    return agg.withColumn("avg_price", F.when(F.col("priced") > 0, F.col("revenue") / F.col("priced")))


def top_viewed_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most viewed products with their views and distinct viewers."""
    ev = market_events(spark, folder).where(F.col("product_id").isNotNull() & (F.col("action_type") == VIEW))
    agg = ev.groupBy("product_id").agg(F.count("*").alias("views"), F.countDistinct("user_id").alias("viewers"))
    return top_k(agg, [F.desc("views"), F.asc("product_id")], k).select("rank", "product_id", "views", "viewers")


def top_sellers_by_purchases(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k sellers with the most purchases, with buyers and purchase value."""
    ev = market_events(spark, folder).where(F.col("seller_id").isNotNull() & (F.col("action_type") == PURCHASE))
    agg = ev.groupBy("seller_id").agg(F.count("*").alias("purchases"), F.countDistinct("user_id").alias("buyers"),
                                      F.sum("price").alias("revenue"))
    return (top_k(agg, [F.desc("purchases"), F.asc("seller_id")], k)
            .select("rank", "seller_id", "purchases", "buyers", "revenue"))


def hourly_top_products(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every UTC hour, the k products with the most events."""
    ev = market_events(spark, folder).where(F.col("timestamp").isNotNull() & F.col("product_id").isNotNull())
    per = ev.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "product_id").agg(F.count("*").alias("events"))
    best = top_k_per_group(per, ["hour"], [F.desc("events"), F.asc("product_id")], k)
    return best.select("hour", "rank", "product_id", "events")


def conversion_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers, likers and buyers per category, and the share of viewers who bought."""
    ev = market_events(spark, folder).where(F.col("user_id").isNotNull() & F.col("product_cat").isNotNull())
    a = F.col("action_type")
    per_user = ev.groupBy("product_cat", "user_id").agg(
        F.max((a == VIEW).cast("int")).alias("v"), F.max((a == LIKE).cast("int")).alias("l"),
        F.max((a == PURCHASE).cast("int")).alias("b"))
    agg = per_user.groupBy("product_cat").agg(
        _count_if(F.col("v") == 1).alias("viewers"), _count_if(F.col("l") == 1).alias("likers"),
        _count_if(F.col("b") == 1).alias("buyers"),
        _count_if((F.col("v") == 1) & (F.col("b") == 1)).alias("viewer_buyers"))
    return agg.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("viewer_buyers") / F.col("viewers")))


def user_product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and product: views, likes, purchases, first view and first purchase."""
    ev = market_events(spark, folder).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    a, ts = F.col("action_type"), F.col("timestamp")
    agg = (ev.where(is_interaction(a)).groupBy("user_id", "product_id")
           .agg(*_action_counts(), F.min(F.when(a == VIEW, ts)).alias("first_view"),
                F.min(F.when(a == PURCHASE, ts)).alias("first_purchase")))
    return agg.withColumn("bought_after_view",
                          F.coalesce(F.col("first_view") <= F.col("first_purchase"), F.lit(False)))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per user."""
    ev = market_events(spark, folder).where(F.col("user_id").isNotNull())
    ts, city = F.col("timestamp"), F.col("user_city")
    latest = F.when(ts.isNotNull() & city.isNotNull(), F.struct((-F.unix_micros(ts)).alias("k"), city.alias("c")))
    return (ev.groupBy("user_id")
            .agg(F.count("*").alias("events"), *_action_counts(),
                 F.countDistinct("product_id").alias("products"), F.countDistinct("seller_id").alias("sellers"),
                 F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"), F.min(latest).alias("lc"))
            .select("user_id", "events", "views", "likes", "purchases", "products", "sellers",
                    "first_seen", "last_seen", F.col("lc.c").alias("last_city")))


def product_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per product, with its most frequent category label."""
    ev = market_events(spark, folder).where(F.col("product_id").isNotNull())
    main = (ev.where(F.col("product_cat").isNotNull()).groupBy("product_id", "product_cat").count()
            .groupBy("product_id")
            .agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("product_cat").alias("c"))).alias("m"))
            .select("product_id", F.col("m.c").alias("main_category")))
    stats = ev.groupBy("product_id").agg(
        F.count("*").alias("events"), *_action_counts(),
        F.countDistinct("user_id").alias("users"), F.countDistinct("seller_id").alias("sellers"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return (stats.join(main, "product_id", "left")
            .select("product_id", "events", "views", "likes", "purchases", "users", "sellers",
                    "main_category", "min_price", "max_price"))


def seller_catalog_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: distinct products offered, products it alone offers, and its events."""
    ev = market_events(spark, folder).where(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
    pairs = ev.groupBy("seller_id", "product_id").agg(F.count("*").alias("n"))
    sellers_of_product = F.count("*").over(Window.partitionBy("product_id"))
    pairs = pairs.withColumn("sellers", sellers_of_product)
    return pairs.groupBy("seller_id").agg(
        F.count("*").alias("products"), _count_if(F.col("sellers") == 1).alias("exclusive"),
        F.sum("n").alias("events"))


def seller_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per seller: products offered, activity by action, buyers, purchase value and span."""
    ev = market_events(spark, folder).where(F.col("seller_id").isNotNull())
    a = F.col("action_type")
    return ev.groupBy("seller_id").agg(
        F.countDistinct("product_id").alias("products"), F.count("*").alias("events"), *_action_counts(),
        F.countDistinct(F.when(a == PURCHASE, F.col("user_id"))).alias("buyers"),
        F.sum(F.when(a == PURCHASE, F.col("price"))).alias("revenue"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


__all__ = [
    "window_action_counts", "tumbling_action_counts", "window_distinct_users", "purchase_events",
    "hourly_category_activity", "daily_active_users", "city_activity_counts", "category_revenue",
    "top_viewed_products", "top_sellers_by_purchases", "hourly_top_products", "conversion_by_category",
    "user_product_funnel", "user_activity_profile", "product_activity_profile", "seller_catalog_size",
    "seller_activity_profile",
]
