"""Activity reports against their SQL statement."""

from __future__ import annotations

import pytest

from marketgraph.plans import activity as q
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    (q.window_action_counts, q.WINDOW_ACTION_COUNTS_SQL),
    (q.tumbling_action_counts, q.TUMBLING_ACTION_COUNTS_SQL),
    (q.window_distinct_users, q.WINDOW_DISTINCT_USERS_SQL),
    (q.purchase_events, q.PURCHASE_EVENTS_SQL),
    (q.hourly_category_activity, q.HOURLY_CATEGORY_ACTIVITY_SQL),
    (q.daily_active_users, q.DAILY_ACTIVE_USERS_SQL),
    (q.city_activity_counts, q.CITY_ACTIVITY_COUNTS_SQL),
    (q.category_revenue, q.CATEGORY_REVENUE_SQL),
    (q.top_viewed_products, q.TOP_VIEWED_PRODUCTS_SQL),
    (q.top_sellers_by_purchases, q.TOP_SELLERS_BY_PURCHASES_SQL),
    (q.hourly_top_products, q.HOURLY_TOP_PRODUCTS_SQL),
    (q.conversion_by_category, q.CONVERSION_BY_CATEGORY_SQL),
    (q.user_product_funnel, q.USER_PRODUCT_FUNNEL_SQL),
    (q.user_activity_profile, q.USER_ACTIVITY_PROFILE_SQL),
    (q.product_activity_profile, q.PRODUCT_ACTIVITY_PROFILE_SQL),
    (q.seller_catalog_size, q.SELLER_CATALOG_SIZE_SQL),
    (q.seller_activity_profile, q.SELLER_ACTIVITY_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_activity_query_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), duck_for(folder), sql)


def test_window_counts_sum_to_twice_the_timed_rows(spark, small_dir):
    from pyspark.sql import functions as F
    from marketgraph.sources.tables import market_events
    total = q.window_action_counts(spark, small_dir).agg(F.sum("event_count")).first()[0]
    timed = market_events(spark, small_dir).where(F.col("timestamp").isNotNull()).count()
    assert total == 2 * timed
