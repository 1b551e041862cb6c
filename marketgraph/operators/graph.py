"""Build the user-product-seller property graph from events.

Vertices come from the three id columns of an event: a user (labelled with
the city at that event), a product (labelled with its category) and a seller
(labelled with its own id).  Edges go from a user to a product, typed by a
recognised action, and from a seller to a product it offers (``PROPOSE``,
once per pair).  Ids are compared as exact text.

All candidates are produced from one scan with ``inline(array(struct, ...))``
rather than a union of three scans, and deduplication is an aggregation with
map-side partial aggregation, so a hot id (a crawler account) collapses in
each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.events import (
    OFFER, PRODUCT, SELLER, USER, is_interaction, type_rank, vertex_color, vertex_title,
)
from marketgraph.operators.spread import join_facts

VERTEX_COLUMNS = ["id", "type", "label"]
EDGE_COLUMNS = ["src", "dst", "relationship"]
GRAPH_FIELDS = ["timestamp", "user_id", "user_city", "product_id", "product_cat", "seller_id", "action_type"]
STACKED_COLUMNS = ["kind", "id", "type", "label", "src", "dst", "relationship"]


def user_vertices(events: DataFrame) -> DataFrame:
    """One User candidate per event naming a user, labelled with its city."""
    return events.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("id"), F.lit(USER).alias("type"), F.col("user_city").alias("label"))


def product_vertices(events: DataFrame) -> DataFrame:
    """One Product candidate per event naming a product, labelled with its category."""
    return events.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("id"), F.lit(PRODUCT).alias("type"), F.col("product_cat").alias("label"))


def seller_vertices(events: DataFrame) -> DataFrame:
    """One Seller candidate per event naming a seller, labelled with the seller id."""
    return events.where(F.col("seller_id").isNotNull()).select(
        F.col("seller_id").alias("id"), F.lit(SELLER).alias("type"), F.col("seller_id").alias("label"))


def _candidate_structs(with_time: bool) -> list:
    def cand(id_col: str, vtype: str, label_col: str):
        fields = [F.col(id_col).alias("id"), F.lit(vtype).alias("type"), F.col(label_col).alias("label")]
        if with_time:
            fields.append(F.col("timestamp").alias("ts"))
        return F.struct(*fields)

    return [cand("user_id", USER, "user_city"), cand("product_id", PRODUCT, "product_cat"),
            cand("seller_id", SELLER, "seller_id")]


def vertex_candidates(events: DataFrame, with_time: bool = False) -> DataFrame:
    """All vertex candidates of the events, repeats kept, from a single scan."""
    cols = ["user_id", "user_city", "product_id", "product_cat", "seller_id"]
    if with_time:
        cols.append("timestamp")
    return (events.select(*cols)
            .select(F.inline(F.array(*_candidate_structs(with_time))))
            .where(F.col("id").isNotNull()))


def dedupe_vertices(candidates: DataFrame) -> DataFrame:
    """Keep one vertex per id.

    The kept candidate is the first by type (User, Product, Seller, others),
    then earliest ``ts``, then smallest label in code-point order, nulls last
    at each step.  ``candidates`` has columns id, type, label and ts.
    Repeats of a label are first reduced to their earliest time, in a hash
    table: only the few different labels of an id are sorted, once, after they
    have met. They are sorted by a hash of the id: ids often begin alike, which
    makes comparing their text slow.
    """
    candidates = candidates.groupBy("id", "type", "label").agg(F.min("ts").alias("ts"))
    candidates = candidates.withColumn("id_hash", F.xxhash64("id")).repartition("id_hash")
    order_key = F.struct(
        type_rank(F.col("type")).alias("r"),
        F.col("type").isNull().alias("t0"), F.col("type").alias("t"),
        F.col("ts").isNull().alias("ts0"), F.col("ts").alias("ts"),
        F.col("label").isNull().alias("l0"), F.col("label").alias("l"),
    )
    return (candidates.groupBy("id_hash", "id")
            .agg(F.min(order_key).alias("k"))
            .select("id", F.col("k.t").alias("type"), F.col("k.l").alias("label")))


def graph_vertices(events: DataFrame) -> DataFrame:
    """The vertex table: exactly one vertex per id across users, products and sellers."""
    return dedupe_vertices(vertex_candidates(events, with_time=True))


def vertex_ids(events: DataFrame) -> DataFrame:
    """Distinct vertex ids (non-null user, product and seller ids)."""
    return (events.select(F.explode(F.array("user_id", "product_id", "seller_id")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def interaction_edges(events: DataFrame) -> DataFrame:
    """User-to-product edges typed by a recognised action; repeats kept."""
    return (events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                         & is_interaction(F.col("action_type")))
            .select(F.col("user_id").alias("src"), F.col("product_id").alias("dst"),
                    F.col("action_type").alias("relationship")))


def offer_pairs(events: DataFrame) -> DataFrame:
    """Distinct (src = seller_id, dst = product_id) pairs seen together in any event."""
    return (events.where(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
            .select(F.col("seller_id").alias("src"), F.col("product_id").alias("dst"))
            .distinct())


def offer_edges(events: DataFrame) -> DataFrame:
    """One PROPOSE edge per distinct seller and product pair, whatever the action."""
    return offer_pairs(events).withColumn("relationship", F.lit(OFFER))


def graph_edges(events: DataFrame) -> DataFrame:
    """All interaction edges with repeats plus one offer edge per seller-product pair."""
    return interaction_edges(events).unionByName(offer_edges(events))


def stack_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices and edges as one table with a ``kind`` column; other fields null."""
    null = F.lit(None).cast("string")
    v = vertices.select(F.lit("vertex").alias("kind"), "id", "type", "label",
                        null.alias("src"), null.alias("dst"), null.alias("relationship"))
    e = edges.select(F.lit("edge").alias("kind"), null.alias("id"), null.alias("type"), null.alias("label"),
                     "src", "dst", "relationship")
    return v.unionByName(e)


def property_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The property graph of the events as a (vertices, edges) pair of DataFrames.

    The column names (id; src, dst) are those graph libraries expect, so the
    pair can be handed to one directly.
    """
    return graph_vertices(events), graph_edges(events)


def vertex_display(vertices: DataFrame) -> DataFrame:
    """Adds the display colour and hover title of each vertex."""
    return vertices.select("id", "type", "label",
                           vertex_color(F.col("type")).alias("color"),
                           vertex_title(F.col("type"), F.col("label")).alias("title"))


def graph_size(events: DataFrame) -> DataFrame:
    """One row: number of vertices and number of edges (repeats counted)."""
    n_vertices = vertex_ids(events).agg(F.count("*").alias("n")).select(
        F.col("n").alias("num_vertices"), F.lit(None).cast("bigint").alias("num_edges"))
    n_interactions = interaction_edges(events).agg(F.count("*").alias("n"))
    n_offers = offer_pairs(events).agg(F.count("*").alias("n"))
    n_edges = n_interactions.unionByName(n_offers).agg(F.sum("n").alias("n")).select(
        F.lit(None).cast("bigint").alias("num_vertices"), F.col("n").cast("bigint").alias("num_edges"))
    return (n_vertices.unionByName(n_edges)
            .agg(F.max("num_vertices").alias("num_vertices"),
                 F.coalesce(F.max("num_edges"), F.lit(0)).cast("bigint").alias("num_edges")))


def vertex_degrees(events: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex by edge type, parallel edges counted.

    Built as one aggregation over per-edge contributions instead of joins,
    so a hot vertex is combined map-side.
    """
    zero, one = F.lit(0), F.lit(1)

    def contrib(df, id_col, oi, oo, ii, io):
        return df.select(F.col(id_col).alias("id"), oi.alias("oi"), oo.alias("oo"), ii.alias("ii"), io.alias("io"))

    inter = interaction_edges(events)
    offers = offer_pairs(events)
    parts = [
        contrib(vertex_ids(events), "id", zero, zero, zero, zero),
        contrib(inter, "src", one, zero, zero, zero),
        contrib(inter, "dst", zero, zero, one, zero),
        contrib(offers, "src", zero, one, zero, zero),
        contrib(offers, "dst", zero, zero, zero, one),
    ]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return allc.groupBy("id").agg(
        F.sum("oi").cast("bigint").alias("out_interactions"),
        F.sum("oo").cast("bigint").alias("out_offers"),
        F.sum("ii").cast("bigint").alias("in_interactions"),
        F.sum("io").cast("bigint").alias("in_offers"))


def edge_weights(events: DataFrame) -> DataFrame:
    """Collapse parallel interaction edges into one weighted edge per (src, dst, relationship)."""
    inter = (events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                          & is_interaction(F.col("action_type")))
             .select(F.col("user_id").alias("src"), F.col("product_id").alias("dst"),
                     F.col("action_type").alias("relationship"), "timestamp"))
    return inter.groupBy("src", "dst", "relationship").agg(
        F.count("*").alias("weight"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def snapshot_vertex_ids(nodes: DataFrame) -> DataFrame:
    """Distinct (batch_id, id) of snapshot vertex rows."""
    return nodes.select("batch_id", "id").distinct()


def valid_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Edges whose two endpoints are vertices of the same snapshot; repeats kept.

    Two left-semi joins: a semi join never multiplies edges, so vertex rows may repeat, and without
    an aggregate on either side AQE splits the edges of a hot vertex.
    """
    ids = nodes.select("batch_id", "id")
    src_ids = ids.select(F.col("batch_id").alias("b1"), F.col("id").alias("i1"))
    dst_ids = ids.select(F.col("batch_id").alias("b2"), F.col("id").alias("i2"))
    kept = links.join(src_ids, (links.batch_id == src_ids.b1) & (links.src == src_ids.i1), "left_semi")
    kept = kept.join(dst_ids, (kept.batch_id == dst_ids.b2) & (kept.dst == dst_ids.i2), "left_semi")
    return kept.select("batch_id", "src", "dst", "relationship")


def dangling_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Edges with an endpoint missing from their snapshot, with which end is missing."""
    ids = snapshot_vertex_ids(nodes)
    j = links
    for end in ("src", "dst"):
        j = join_facts(j, ids.select("batch_id", F.col("id").alias(end), F.lit(True).alias(f"has_{end}")), ["batch_id", end], "left")
    has_src = F.col("has_src").isNotNull()
    has_dst = F.col("has_dst").isNotNull()
    missing = (F.when(~has_src & ~has_dst, "both").when(~has_src, "src").when(~has_dst, "dst"))
    return (j.where(~has_src | ~has_dst)
            .select("batch_id", "src", "dst", "relationship", missing.alias("missing")))
