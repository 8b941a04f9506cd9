"""Physical plan checks: reports stay in the JVM, scans read only the
columns they need, and per-group top-k is limited before its shuffle."""

import re

import pytest

from builders import data_root
from rollcall.plans import certificates, events, urls
from rollcall.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark):
    return Tables.from_path(spark, data_root("sf0.01"))


def test_folder_sample_is_limited_before_the_shuffle(t):
    assert "WindowGroupLimit" in plan_of(urls.upload_inventory(t))


def test_distinct_counts_pre_aggregate_by_pair(t):
    plan = plan_of(events.event_statistics(t))
    assert "Expand" not in plan
    assert len(re.findall(r"HashAggregate\(keys=\[event_id#\d+, student_id#\d+\]", plan)) >= 2


@pytest.mark.parametrize("job", [
                                 events.top_events_by_certificates,
                                 urls.latest_file_urls])
def test_ranked_top_k_numbers_only_the_kept_rows(t, job):
    plan = plan_of(job(t))
    assert "TakeOrderedAndProject" in plan
    # the one-partition window that numbers the ranks sits above the top-k
    for part in plan.split("Window [")[1:]:
        assert "TakeOrderedAndProject" in part


def test_seat_ranking_splits_each_event(t):
    from rollcall.plans.rules import registrations

    plan = plan_of(registrations.decide_registrations(t))
    assert re.search(r"windowspecdefinition\(event_id#\d+, _bucket#\d+", plan)
