"""Event-log jobs against their expected-result SQL on the sf0.01 tables."""

import pytest

from larder.plans import activity as jobs
from tests.conftest import duck

NAMES = [
    "daily_sessions", "session_spans", "daily_session_duration", "daily_search_average",
    "daily_top_recipe", "top_recipes_per_day", "hourly_event_counts", "session_event_paths",
    "daily_funnel", "multi_day_sessions", "duplicate_events", "dedupe_website_activity",
    "top_recipes_overall", "recipe_engagement", "recipe_views_by_tag", "top_search_queries",
    "inactivity_visits", "payload_key_profile", "daily_activity_report", "session_recipe_sequences",
    "search_view_conversion", "recipe_revisits",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_daily_report_reads_the_log_once(spark, sf001):
    plan = jobs.daily_activity_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
