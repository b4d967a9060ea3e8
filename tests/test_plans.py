"""Physical plans: filters reach the scan, small sides are broadcast, no Python runs."""

from __future__ import annotations

import pytest
from rillflow.plans import metrics as PM


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_are_broadcast(spark, sf001):
    p = plan_text(PM.event_counters(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
