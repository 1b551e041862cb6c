"""The watermark rules over the whole log, against their SQL statement and the no-watermark counts."""

from __future__ import annotations

import pytest
from marketgraph.plans import watermarks as wm


@pytest.mark.parametrize("query", [wm.watermark_dropped_contributions, wm.stream_batch_progress], ids=lambda f: f.__name__)
def test_events_are_aggregated_before_they_are_shuffled(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(plan):
        if "Exchange hashpartitioning" in line:
            assert "Aggregate" in plan[i + 1] or "Aggregate" in plan[i + 2] or "Window" in plan[i + 2], line
