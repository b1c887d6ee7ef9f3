"""Plan shape: no row is paired with every other, and no Python runs per row.

Every batch job's executed physical plan is checked for cartesian products,
nested-loop joins and Python evaluation.  Only the fetch jobs may run Python
(they call an HTTP API from executors).
"""

from __future__ import annotations

import os

import pytest

from chatframes.plans import queries as Q

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [name for name in dir(Q)
        if not name.startswith("_") and callable(getattr(Q, name))
        and getattr(getattr(Q, name), "__module__", "") == Q.__name__
        and name not in {"pages", "reply_pages", "history", "blocked", "message_store_rows"}]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairs_and_no_python(spark, data_root, name):
    df = getattr(Q, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(df)
    assert not [op for op in FORBIDDEN if op in plan], plan[:2000]


def test_message_fields_read_only_needed_columns(spark, data_root):
    df = Q.message_fields(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in plan


@pytest.mark.parametrize("name", ["message_fields", "user_directory_load", "pull_outcomes", "legacy_attachments"])
def test_bodies_are_not_shuffled(spark, data_root, name):
    """Only a scan and what is computed in its own stage may hold a page's body."""
    df = getattr(Q, name)(spark, os.path.join(data_root, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = [part for part in plan.split("\n\n") if any(f") {op}" in part for op in (
        "Exchange", "BroadcastExchange", "HashAggregate", "SortAggregate", "ObjectHashAggregate", "Window"))]
    assert moved and not [part for part in moved if "body#" in part or "doc#" in part]
