"""Forecasts find a made-up pattern again and beat last week's numbers on held-back days."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from larder.operators import events as ev
from larder.operators.forecast import forecast_counts
from larder.plans.activity import recipe_demand_forecast
from larder.sources import read_table

START = dt.date(2026, 5, 4)
SCHEMA = "item string, day date, n long"


def _views(item: str, day: dt.date) -> float:
    """Made-up demand: two levels, busier weekends, one item growing by 20 a week."""
    weekend = 1.6 if day.weekday() >= 5 else 0.76
    level = {"steady": 500.0, "growing": 700.0 + 20 * (day - START).days / 7}[item]
    return level * weekend


def test_level_growth_and_weekdays_are_found(spark):
    rows = [(item, day, round(_views(item, day))) for item in ("steady", "growing")
            for day in (START - dt.timedelta(days=i) for i in range(1, 85))]
    got = forecast_counts(spark.createDataFrame(rows + [("steady", START, 9), ("new", START, 5)], SCHEMA), "item", START).collect()
    assert sorted((r.item, r.day) for r in got) == [(item, START + dt.timedelta(days=i)) for item in ("growing", "steady") for i in range(7)]
    assert all(abs(r.expected / _views(r.item, r.day) - 1) < 0.05 for r in got)


def test_short_histories(spark):
    one_day = spark.createDataFrame([("a", START - dt.timedelta(days=1), 3), ("b", START, 3)], SCHEMA)
    got = forecast_counts(one_day, "item", START).collect()
    assert len(got) == 7 and all(abs(r.expected - 3) < 1e-9 for r in got)
    fading = spark.createDataFrame([("a", START - dt.timedelta(days=60), 900), ("a", START - dt.timedelta(days=1), 1)], SCHEMA)
    assert all(r.expected >= 0 and math.isfinite(r.expected) for r in forecast_counts(fading, "item", START).collect())
    assert forecast_counts(one_day, "item", START - dt.timedelta(days=1)).count() == 0


def test_beats_last_weeks_views_on_a_held_back_week(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "website_activity")
    last = raw.agg(F.max(F.to_date("event_timestamp"))).first()[0]
    counts = {(r.recipe_id, r.day): r.views for r in ev.recipe_view_counts(ev.parse_events(raw), keep_null_id=False).collect()}
    week = dt.timedelta(days=7)
    raw.where(F.to_date("event_timestamp") <= F.lit(last - week)).write.parquet(f"{tmp_path}/website_activity.parquet")
    got = recipe_demand_forecast(spark, str(tmp_path)).collect()
    assert {r.day for r in got} == {last - week + dt.timedelta(days=i) for i in range(7)}
    assert {r.recipe_id for r in got} == {recipe for recipe, day in counts if day < last - week}
    ours = sum((r.expected_views - counts.get((r.recipe_id, r.day), 0)) ** 2 for r in got)
    naive = sum((counts.get((r.recipe_id, r.day - week), 0) - counts.get((r.recipe_id, r.day), 0)) ** 2 for r in got)
    assert ours < 0.7 * naive
