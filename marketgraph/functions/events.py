"""The event model: schema, recognised actions, vertex kinds and time helpers.

Every helper returns a :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

# The eight fields of a landed event, all nullable, in their published order.
EVENT_FIELDS = [
    "timestamp", "user_id", "user_city", "product_id",
    "product_cat", "seller_id", "action_type", "price",
]

EVENT_SCHEMA = StructType([
    StructField("timestamp", TimestampType()),
    StructField("user_id", StringType()),
    StructField("user_city", StringType()),
    StructField("product_id", StringType()),
    StructField("product_cat", StringType()),
    StructField("seller_id", StringType()),
    StructField("action_type", StringType()),
    StructField("price", DoubleType()),
])

# Landing metadata carried by the event log next to the event fields.
LOG_FIELDS = EVENT_FIELDS + ["arrival_time", "source_file"]

# Action codes of the marketplace: view, like and purchase.
VIEW = "VUES"
LIKE = "AIME"
PURCHASE = "ACHAT"
RECOGNISED_ACTIONS = (VIEW, LIKE, PURCHASE)

# Relationship of a seller-to-product offer edge.
OFFER = "PROPOSE"

# Vertex types, in the order that decides which one an id keeps.
USER, PRODUCT, SELLER = "User", "Product", "Seller"
TYPE_ORDER = (USER, PRODUCT, SELLER)

# Display colours by vertex type, and the colour of any other type.
VERTEX_COLORS = {"User": "#4C9BE8", "Seller": "#5EBD7A", "Product": "#F4A442"}
OTHER_COLOR = "#AAA"

# Separator of a vertex hover title: space, em dash, space.
TITLE_SEPARATOR = " — "

MICROS_PER_SECOND = 1_000_000


def is_interaction(action: Column) -> Column:
    """True when the action is exactly one of the recognised actions."""
    return action.isin(*RECOGNISED_ACTIONS)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    Works on microseconds since the epoch, so the result does not depend on
    the session time zone (hours and days are UTC).
    """
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour."""
    return floor_time(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(ts)
    day_micros = 86_400 * MICROS_PER_SECOND
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day_micros))) / day_micros).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def vertex_color(vertex_type: Column) -> Column:
    """Display colour of a vertex type."""
    expr = F.when(vertex_type == USER, VERTEX_COLORS[USER])
    expr = expr.when(vertex_type == SELLER, VERTEX_COLORS[SELLER])
    expr = expr.when(vertex_type == PRODUCT, VERTEX_COLORS[PRODUCT])
    return expr.otherwise(OTHER_COLOR)


def vertex_title(vertex_type: Column, label: Column) -> Column:
    """Hover title: type, em dash and label; the type alone when the label is null."""
    return F.when(label.isNull(), vertex_type).otherwise(F.concat(vertex_type, F.lit(TITLE_SEPARATOR), label))


def type_rank(vertex_type: Column) -> Column:
    """Position of a vertex type in the keep order (User, Product, Seller, others)."""
    return (F.when(vertex_type == USER, 0).when(vertex_type == PRODUCT, 1)
            .when(vertex_type == SELLER, 2).otherwise(3))
