"""Products that each user is most likely to buy next, learned from everyone's views, likes and purchases.

A product's share of demand within its category is the same for all users; how much a user cares for a category
is their own. How far that interest is trusted against the taste of all is learned on the log's latest purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketgraph.functions.events import PURCHASE, is_interaction
from marketgraph.operators.spread import join_facts
from marketgraph.session import work_root
from marketgraph.sources.tables import market_events

#: How many products of average taste a user's own history is held against; the last one all but ignores the user.
PRIORS = (0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 1e6)


def product_categories(events: DataFrame) -> DataFrame:
    """(product_id, category): the category that most events of a product give, the smallest of several; empty if none does."""
    named = events.groupBy("product_id", "product_cat").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(F.col("product_cat").isNull(), -F.col("n"), F.coalesce("product_cat", F.lit("")).alias("category")))
    return named.groupBy("product_id").agg(best["category"].alias("category"))


def _in_order() -> WindowSpec:
    """A user's categories in order."""
    return Window.partitionBy("user_id").orderBy("category")


def _of_user() -> WindowSpec:
    """All categories of a user, each as in order."""
    return _in_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def interests(pairs: DataFrame) -> DataFrame:
    """(user_id, category, touched, bought, total): distinct products that a user dealt with and bought in the category, and dealt with in all."""
    own = pairs.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("touched"), F.sum("bought").alias("bought"))
    return own.withColumn("total", F.sum("touched").over(_of_user()))


def _pairs(events: DataFrame, categories: DataFrame) -> DataFrame:
    pairs = events.groupBy("user_id", "product_id").agg(F.max((F.col("action_type") == PURCHASE).cast("int")).alias("bought"))
    return join_facts(pairs, categories, ["product_id"])


def learned_prior(events: DataFrame, categories: DataFrame, latest: float = 0.2) -> float:
    """The prior of PRIORS under which the categories of the ``latest`` share of purchases were likeliest, given all that came before."""
    timed = events.where(F.col("timestamp").isNotNull())
    cut = timed.where(F.col("action_type") == PURCHASE).agg(F.percentile_approx(F.unix_micros("timestamp"), 1 - latest)).first()[0]
    if cut is None:
        return PRIORS[-1]
    early = F.unix_micros("timestamp") <= cut
    own = interests(_pairs(timed.where(early), categories)).checkpoint()
    shares = own.groupBy("category").agg(F.sum("bought").alias("bought"))
    later = join_facts(timed.where(~early & (F.col("action_type") == PURCHASE)), categories, ["product_id"])
    later = join_facts(later.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n")), shares, ["category"])
    later = later.join(own.select("user_id", "total").distinct(), "user_id").join(own.select("user_id", "category", "touched"), ["user_id", "category"], "left")
    all_bought = shares.agg(F.sum("bought")).first()[0] or 1
    likely = [F.sum(F.col("n") * F.log((F.coalesce("touched", F.lit(0)) + p * (F.col("bought") + 1) / all_bought) / (F.col("total") + p))) for p in PRIORS]
    sums = later.agg(*likely).first()
    return max(zip(sums, PRIORS))[1] if sums[0] is not None else PRIORS[-1]


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, product_id, score): the ``k`` products with the highest score for every user, ties by product id.

    The score estimates the chance that the user's next purchase is that product: the user's interest in its category times its share of
    demand there. Demand counts each buyer once and, for products few have bought yet, other users who dealt with it at the overall rate of buying, so
    a crawler weighs no more than anyone else. A product may be recommended again after it was bought. Only the best ``k`` of the
    categories a user knows and the best ``k`` of all can be among a user's best, so no user meets all products. What a user dealt with is
    worked out once and kept in the session's checkpoint folder; candidates are scored and ranked where a user's categories lie.
    """
    work_root(events.sparkSession)
    events = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & is_interaction(F.col("action_type")))
    categories = product_categories(events).checkpoint()
    prior = learned_prior(events, categories)
    pairs = _pairs(events, categories).checkpoint()
    rate = pairs.agg(F.avg("bought")).first()[0] or 0.0
    demand = pairs.groupBy("category", "product_id").agg((F.sum("bought") + rate * F.sum(1 - F.col("bought"))).alias("demand"))
    sums = demand.groupBy("category").agg(F.sum("demand").alias("of_category"))
    demand = join_facts(demand, sums, ["category"])
    everything = demand.agg(F.sum("demand")).first()[0] or 1.0
    demand = demand.where("demand > 0").select("category", "product_id", (F.col("demand") / F.col("of_category")).alias("share"), (F.col("demand") / everything).alias("overall"))

    order = Window.partitionBy("category").orderBy(F.desc("share"), "product_id")
    best = demand.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    best = best.groupBy("category").agg(F.collect_list(F.struct("product_id", "share", "overall")).alias("products"))
    top = demand.orderBy(F.desc("overall"), "product_id").limit(k).collect()  # k rows
    popular = [F.struct(*[F.lit(r[c]).alias(c) for c in ("category", "product_id", "overall")]) for r in top]

    def score(touched: Column, share: Column, p: Column) -> Column:
        """A candidate, so that the best one sorts first."""
        return F.struct((-(touched * share + prior * p["overall"]) / (F.col("total") + prior)).alias("less"), p["product_id"].alias("product_id"))

    # A category is one row of k products. Sent to the users, whose categories lie in order, it leaves them so: candidates are never shuffled or sorted as rows.
    known = interests(pairs).join(F.broadcast(best), "category", "left")
    own = F.transform("products", lambda p: score(F.col("touched"), p["share"], p))
    users = known.select("user_id", "category", "total", own.alias("own")).select(
        "user_id", "total", F.flatten(F.collect_list("own").over(_of_user())).alias("candidates"),
        F.collect_list("category").over(_of_user()).alias("categories"), F.row_number().over(_in_order()).alias("nth")).where("nth = 1")
    candidates = F.col("candidates")
    if top:  # those of a category that the user knows are among its best already
        others = F.filter(F.array(*popular), lambda p: ~F.array_contains("categories", p["category"]))
        candidates = F.concat(candidates, F.transform(others, lambda p: score(F.lit(0), F.lit(0.0), p)))
    found = users.select("user_id", F.posexplode(F.slice(F.sort_array(candidates), 1, k)).alias("at", "c"))
    return found.select("user_id", (F.col("at") + 1).alias("rank"), "c.product_id", (-F.col("c.less")).alias("score"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every user of the log, most likely purchase first."""
    return recommend(market_events(spark, folder))
