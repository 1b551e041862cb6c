"""Data-quality reports on the event log: validation, price bands, odd actions, lateness,
label conflicts, id collisions and duplicates.

Joins with ``category_bands`` are left to Catalyst: the band table is a tiny
Parquet scan, so its measured size selects a broadcast hash join, and a large
band table would fall back to a sort-merge join without any change here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.events import (
    LOG_FIELDS, PRODUCT, RECOGNISED_ACTIONS, USER, is_interaction, seconds_between, utc_hour,
)
from marketgraph.operators import dedup
from marketgraph.session import work_dir
from marketgraph.sources.tables import category_bands, market_events

EVENT_ROW_VALIDATION_SQL = """
  SELECT e.*, list_filter([
      CASE WHEN e.timestamp IS NULL THEN 'no_timestamp' END,
      CASE WHEN e.user_id IS NULL THEN 'no_user' END,
      CASE WHEN e.product_id IS NULL THEN 'no_product' END,
      CASE WHEN e.seller_id IS NULL THEN 'no_seller' END,
      CASE WHEN e.action_type IS NULL OR e.action_type NOT IN ('VUES', 'AIME', 'ACHAT') THEN 'bad_action' END,
      CASE WHEN b.category IS NULL THEN 'unknown_category' END,
      CASE WHEN b.category IS NOT NULL AND (e.price IS NULL OR e.price < b.min_price OR e.price > b.max_price)
           THEN 'bad_price' END], lambda x: x IS NOT NULL) AS problems
  FROM market_events e LEFT JOIN category_bands b ON e.product_cat = b.category
"""

PRICE_BAND_VIOLATIONS_SQL = """
  SELECT e.*, CASE WHEN e.price IS NULL THEN 'missing' WHEN e.price < b.min_price THEN 'low' ELSE 'high' END AS issue
  FROM market_events e JOIN category_bands b ON e.product_cat = b.category
  WHERE e.price IS NULL OR e.price < b.min_price OR e.price > b.max_price
"""

UNKNOWN_ACTION_REPORT_SQL = r"""
  SELECT action_type, count(*) AS rows,
         upper(regexp_replace(action_type, '^\s+|\s+$', '', 'g')) AS normalized,
         coalesce(upper(regexp_replace(action_type, '^\s+|\s+$', '', 'g')) IN ('VUES', 'AIME', 'ACHAT'), false)
           AS recognised_after
  FROM market_events WHERE action_type IS NULL OR action_type NOT IN ('VUES', 'AIME', 'ACHAT')
  GROUP BY action_type
"""

ARRIVAL_LAG_STATS_SQL = """
  SELECT date_trunc('hour', arrival_time) AS hour, count(*) AS rows,
         count(*) FILTER (WHERE timestamp IS NULL) AS no_time,
         count(*) FILTER (WHERE lag < 0) AS future, count(*) FILTER (WHERE lag > 10) AS over_10s,
         count(*) FILTER (WHERE lag > 3600) AS over_1h, max(lag) AS max_lag_s
  FROM (SELECT *, (epoch_us(arrival_time) - epoch_us(timestamp)) / 1e6 AS lag FROM market_events) x
  GROUP BY 1
"""

LABEL_CONFLICTS_SQL = """
  WITH p AS (SELECT 'User' AS type, user_id AS id, user_city AS label FROM market_events
             WHERE user_id IS NOT NULL AND user_city IS NOT NULL
             UNION ALL
             SELECT 'Product', product_id, product_cat FROM market_events
             WHERE product_id IS NOT NULL AND product_cat IS NOT NULL),
       c AS (SELECT type, id, label, count(*) AS n FROM p GROUP BY ALL)
  SELECT type, id, count(*) AS labels, first(label ORDER BY n DESC, label) AS top_label,
         max(n) / sum(n) AS top_share
  FROM c GROUP BY type, id HAVING count(*) >= 2
"""

ID_TYPE_COLLISIONS_SQL = """
  WITH r AS (SELECT row_number() OVER () AS rid, user_id, product_id, seller_id FROM market_events),
       x AS (SELECT rid, user_id AS id, 1 AS role FROM r WHERE user_id IS NOT NULL
             UNION ALL SELECT rid, product_id, 2 FROM r WHERE product_id IS NOT NULL
             UNION ALL SELECT rid, seller_id, 3 FROM r WHERE seller_id IS NOT NULL)
  SELECT id, list_transform(list_sort(list(DISTINCT role)), lambda r: ['User', 'Product', 'Seller'][r]) AS roles,
         count(DISTINCT rid) AS rows
  FROM x GROUP BY id HAVING count(DISTINCT role) >= 2
"""

EXACT_DUPLICATE_EVENTS_SQL = """
  SELECT *, count(*) AS copies FROM market_events GROUP BY ALL HAVING count(*) > 1
"""

_EVENT_COLS = "timestamp, user_id, user_city, product_id, product_cat, seller_id, action_type, price"

REDELIVERED_EVENTS_SQL = f"""
  SELECT {_EVENT_COLS}, count(DISTINCT source_file) AS files,
         min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
  FROM market_events GROUP BY {_EVENT_COLS} HAVING count(DISTINCT source_file) >= 2
"""

EVENT_DEDUP_SQL = f"""
  SELECT {_EVENT_COLS}, first(arrival_time ORDER BY arrival_time, source_file) AS arrival_time,
         first(source_file ORDER BY arrival_time, source_file) AS source_file
  FROM market_events GROUP BY {_EVENT_COLS}
"""

PROBLEM_CODES = ("no_timestamp", "no_user", "no_product", "no_seller", "bad_action", "unknown_category", "bad_price")


def validate_rows(events: DataFrame, bands: DataFrame) -> DataFrame:
    """Every event row with ``problems``, the array of rule codes it breaks (empty = accepted)."""
    b = bands.select(F.col("category").alias("_cat"), F.col("min_price").alias("_lo"),
                     F.col("max_price").alias("_hi"))
    j = events.join(b, events.product_cat == b._cat, "left")
    known = F.col("_cat").isNotNull()
    price = F.col("price")
    checks = [
        F.when(F.col("timestamp").isNull(), "no_timestamp"),
        F.when(F.col("user_id").isNull(), "no_user"),
        F.when(F.col("product_id").isNull(), "no_product"),
        F.when(F.col("seller_id").isNull(), "no_seller"),
        F.when(~F.coalesce(is_interaction(F.col("action_type")), F.lit(False)), "bad_action"),
        F.when(~known, "unknown_category"),
        F.when(known & (price.isNull() | (price < F.col("_lo")) | (price > F.col("_hi"))), "bad_price"),
    ]
    return j.select(*LOG_FIELDS, F.array_compact(F.array(*checks)).alias("problems"))


def split_validated(validated: DataFrame, clean_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Write accepted rows (no problem) and quarantined rows (with their problems) as two tables."""
    validated.where(F.size("problems") == 0).drop("problems").write.mode(mode).parquet(clean_path)
    validated.where(F.size("problems") > 0).write.mode(mode).parquet(quarantine_path)


def band_violations(events: DataFrame, bands: DataFrame) -> DataFrame:
    """Rows of a known category whose price is missing, below or above the band."""
    b = bands.select(F.col("category").alias("_cat"), F.col("min_price").alias("_lo"),
                     F.col("max_price").alias("_hi"))
    j = events.join(b, events.product_cat == b._cat, "inner")
    price = F.col("price")
    issue = F.when(price.isNull(), "missing").when(price < F.col("_lo"), "low").when(price > F.col("_hi"), "high")
    return j.select(*LOG_FIELDS, issue.alias("issue")).where(F.col("issue").isNotNull())


def strip_upper(c) -> F.Column:
    """Leading and trailing white space removed, then upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_actions(events: DataFrame) -> DataFrame:
    """Every action value other than the recognised ones, with its count and normalised form."""
    a = F.col("action_type")
    odd = events.where(a.isNull() | ~a.isin(*RECOGNISED_ACTIONS))
    agg = odd.groupBy("action_type").agg(F.count("*").alias("rows"))
    norm = strip_upper(a)
    return agg.select("action_type", "rows", norm.alias("normalized"),
                      F.coalesce(norm.isin(*RECOGNISED_ACTIONS), F.lit(False)).alias("recognised_after"))


def arrival_lags(events: DataFrame) -> DataFrame:
    """Per arrival hour: rows, rows without time, future rows, late rows and the largest lag."""
    lag = seconds_between(F.col("arrival_time"), F.col("timestamp"))
    ev = events.select(utc_hour(F.col("arrival_time")).alias("hour"), F.col("timestamp"), lag.alias("lag"))
    return ev.groupBy("hour").agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("timestamp").isNull(), True)).alias("no_time"),
        F.count(F.when(F.col("lag") < 0, True)).alias("future"),
        F.count(F.when(F.col("lag") > 10, True)).alias("over_10s"),
        F.count(F.when(F.col("lag") > 3600, True)).alias("over_1h"),
        F.max("lag").alias("max_lag_s"))


def label_conflicts(events: DataFrame) -> DataFrame:
    """Users with several cities and products with several categories."""
    pairs = events.select(F.inline(F.array(
        F.struct(F.lit(USER).alias("type"), F.col("user_id").alias("id"), F.col("user_city").alias("label")),
        F.struct(F.lit(PRODUCT).alias("type"), F.col("product_id").alias("id"),
                 F.col("product_cat").alias("label")))))
    per_label = (pairs.where(F.col("id").isNotNull() & F.col("label").isNotNull())
                 .groupBy("type", "id", "label").agg(F.count("*").alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("k"), F.col("label").alias("l"), F.col("n").alias("n")))
    agg = per_label.groupBy("type", "id").agg(F.count("*").alias("labels"), top.alias("top"),
                                               F.sum("n").alias("total"))
    return (agg.where(F.col("labels") >= 2)
            .select("type", "id", "labels", F.col("top.l").alias("top_label"),
                    (F.col("top.n") / F.col("total")).alias("top_share")))


def id_collisions(events: DataFrame) -> DataFrame:
    """Ids used in more than one role, with their roles and the rows naming them.

    Each row emits one entry per distinct id it names, carrying a bit mask of
    the roles that id has in that row, so a row naming the same id twice
    counts once and the mask ORs together in a plain aggregation.
    """
    u, p, s = F.col("user_id"), F.col("product_id"), F.col("seller_id")
    def bit(cond, v):
        return F.when(cond, F.lit(v)).otherwise(F.lit(0))

    user_mask = F.lit(1).bitwiseOR(bit(p.eqNullSafe(u), 2)).bitwiseOR(bit(s.eqNullSafe(u), 4))
    product_mask = F.lit(2).bitwiseOR(bit(s.eqNullSafe(p), 4))
    entries = F.array(
        F.struct(u.alias("id"), user_mask.alias("m")),
        F.struct(F.when(~p.eqNullSafe(u), p).alias("id"), product_mask.alias("m")),
        F.struct(F.when(~s.eqNullSafe(u) & ~s.eqNullSafe(p), s).alias("id"), F.lit(4).alias("m")),
    )
    per_id = (events.select(F.inline(entries)).where(F.col("id").isNotNull())
              .groupBy("id").agg(F.bit_or("m").alias("mask"), F.count("*").alias("rows")))
    roles = F.array_compact(F.array(
        F.when(F.col("mask").bitwiseAND(1) > 0, F.lit("User")),
        F.when(F.col("mask").bitwiseAND(2) > 0, F.lit("Product")),
        F.when(F.col("mask").bitwiseAND(4) > 0, F.lit("Seller"))))
    return (per_id.where(F.bit_count("mask") >= 2)
            .select("id", roles.alias("roles"), "rows"))


def write_deduplicated(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the deduplicated event log (earliest copy of each event) as a Parquet table."""
    dedup.first_arrivals(events).write.mode(mode).parquet(path)


def event_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each event row with the rule codes it breaks, from the tables of accepted and of quarantined rows."""
    base = work_dir(spark, "validated-events")
    split_validated(validate_rows(market_events(spark, folder), category_bands(spark, folder)), f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").withColumn("problems", F.array().cast("array<string>"))
    return clean.unionByName(spark.read.parquet(f"{base}/quarantine"))


def price_band_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Events priced outside their category band, or without a price."""
    return band_violations(market_events(spark, folder), category_bands(spark, folder))


def unknown_action_report(spark: SparkSession, folder: str) -> DataFrame:
    """Action values that are not exactly recognised."""
    return unknown_actions(market_events(spark, folder))


def arrival_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness of arrivals per arrival hour."""
    return arrival_lags(market_events(spark, folder))


def label_conflicts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose label disagrees between events."""
    return label_conflicts(market_events(spark, folder))


def id_type_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids used by more than one kind of entity."""
    return id_collisions(market_events(spark, folder))


def exact_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeated with identical values in all columns."""
    return dedup.exact_duplicates(market_events(spark, folder))


def redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered in more than one file."""
    return dedup.redelivered(market_events(spark, folder))


def event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated event log, earliest copy of each event, written as a table and read back."""
    path = work_dir(spark, "distinct-events")
    write_deduplicated(market_events(spark, folder), path)
    return spark.read.parquet(path)
