"""Small hand-worked cases for the main jobs, written as tables in a scratch folder.

All names, addresses and events here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest

from larder.plans import activity, locations
from larder.sources import SCHEMAS


def _write(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_recipe_recommendation_case(spark):
    folder = _write(spark, {
        "customer_data": [(1, "a", "x", "a@x"), (2, "b", "y", "b@x"), (3, "c", "z", "c@x")],
        "customer_address": [(11, 1, "Town", "XX"), (12, 2, "town ", "xx"), (13, 3, "TOWN", "XX")],
        "us_cities": [("Town", "XX", "POINT(0 0)")],
        "recipe_tags": [(1, " vegan"), (2, "beef"), (3, "curry")],
        "customer_survey": [(1, 1, True), (1, 2, True), (1, 3, True), (2, 2, False), (2, 2, False),
                            (2, 3, False), (3, 99, True)],
        "recipe": [(1, "stew", ["beef", " slow"]), (2, "burger", [" beef"]), (3, "air", [])],
    })
    got = {r.customer_id: tuple(r)[3:] for r in locations.recipe_recommendation(spark, folder).collect()}
    assert got == {1: ("vegan", "beef", "curry", None), 2: ("beef", None, "curry", "burger"),
                   3: (None, None, None, None)}


def test_recommendation_counts_each_matching_address(spark):
    folder = _write(spark, {
        "customer_data": [(1, "a", "x", "a@x")],
        "customer_address": [(11, 1, "Town", "XX"), (12, 1, " town", "XX")],
        "us_cities": [("Town", "XX", "POINT(0 0)"), ("TOWN ", "XX", "POINT(0 1)")],
        "recipe_tags": [(1, "a"), (2, "b"), (3, "c")],
        "customer_survey": [(1, 1, True), (1, 2, True), (1, 3, True)],
        "recipe": [(1, "r", ["b"])],
    })
    row = locations.recipe_recommendation(spark, folder).collect()[0]
    assert (row.pref_1, row.pref_2, row.pref_3, row.recipe_name) == ("a", None, "b", None)


def _hub_tables(with_gary=True):
    cities = [("Chicago", "IL", "POINT(0 0)"), ("Brownsville", "TN", "POINT(8 0)"), ("Arlington", "VA", "POINT(4 0)")]
    if with_gary:
        cities.append(("Gary", "IN", "POINT(1 0)"))
    return {
        "us_cities": cities,
        "customer_data": [(1, "Ann", "Lee", "a"), (2, "Bo", "Li", "b"), (3, "Cy", "Wu", "c")],
        "customer_address": [(11, 1, "BROWNSVILLE ", "tn"), (12, 2, "Arlington", "VA"), (13, 3, "Brownsville", "TN")],
        "customer_survey": [(1, 1, True), (1, 2, True), (1, 3, False), (2, 1, True), (3, 1, False)],
    }


def test_impacted_customers_case(spark):
    rows = [tuple(r) for r in locations.impacted_customers(spark, _write(spark, _hub_tables())).collect()]
    assert rows == [("Ann Lee", "Brownsville", "TN", 2, 553, 484)]


def test_impacted_customers_of_other_hubs_and_regions(spark):
    found = locations.impacted_customers(spark, _write(spark, _hub_tables()), hubs=[("gary", "Gary", "IN")],
                                         regions=[(("Arlington",), None)])
    assert [r.asDict() for r in found.collect()] == [{
        "customer_name": "Bo Li", "customer_city": "Arlington", "customer_state": "VA", "food_pref_count": 1,
        "gary_distance_miles": 207}]


def test_search_conversion_and_revisits(spark):
    ts = dt.datetime.fromisoformat
    rows = [(1, "s1", ts("2024-01-01 23:40:00"), '{"event":"search","query":" Soup "}'),
            (1, "s1", ts("2024-01-01 23:40:00"), '{"event":"search","query":" Soup "}'),  # a copy
            (2, "s1", ts("2024-01-02 00:10:00"), '{"event":"view_recipe","recipe_id":"7"}'),  # 30 minutes later
            (3, "s1", ts("2024-01-02 00:10:00"), '{"event":"search","query":"soup"}'),  # a view at the same time
            (4, "s2", ts("2024-01-01 23:39:59"), '{"event":"search","query":"soup"}'),
            (5, "s2", ts("2024-01-02 00:10:00"), '{"event":"view_recipe","recipe_id":"7"}'),
            (6, "s1", ts("2024-01-03 00:00:00"), '{"event":"view_recipe","recipe_id":"7"}')]
    folder = _write(spark, {"website_activity": rows})
    assert sorted(tuple(r) for r in activity.search_view_conversion(spark, folder).collect()) == [
        (dt.date(2024, 1, 1), "soup", 2, 1, 0.5), (dt.date(2024, 1, 2), "soup", 1, 0, 0.0)]
    assert [tuple(r) for r in activity.recipe_revisits(spark, folder).collect()] == [("7", 2, 1)]


def test_impacted_customers_without_a_hub_is_empty(spark):
    assert locations.impacted_customers(spark, _write(spark, _hub_tables(with_gary=False))).count() == 0


def test_daily_activity_report_case(spark):
    ts = dt.datetime.fromisoformat
    rows = [
        (1, "s1", ts("2024-01-01 10:00:00.900"), '{"event":"search"}'),
        (2, "s1", ts("2024-01-01 10:00:10"), '{"event":"view_recipe","recipe_id":"r1"}'),
        (3, "s1", ts("2024-01-01 10:00:20"), '{"event":"VIEW_RECIPE","recipe_id":"r1"}'),
        (4, "s1", ts("2024-01-01 10:00:30.100"), '{"event":"search"}'),
        (5, "s2", ts("2024-01-01 23:59:50"), '{"event":"view_recipe","recipe_id":"r2"}'),
        (6, "s2", ts("2024-01-02 00:00:10"), '{"event":"pageview"}'),
    ]
    got = [tuple(r) for r in activity.daily_activity_report(spark, _write(spark, {"website_activity": rows})).collect()]
    assert got == [(dt.date(2024, 1, 1), 2, 25.0, pytest.approx(1.777778), "r1"),
                   (dt.date(2024, 1, 2), 1, None, 0.0, None)]


def test_daily_activity_report_null_day_and_session(spark):
    ts = dt.datetime.fromisoformat
    rows = [(1, None, ts("2024-01-01 10:00:00"), '{"event":"view_recipe"}'),
            (2, None, ts("2024-01-01 10:00:05"), "not json"),
            (3, "s1", None, '{"event":"search"}')]
    got = {r.day: tuple(r)[1:] for r in activity.daily_activity_report(spark, _write(spark, {"website_activity": rows})).collect()}
    assert got[dt.date(2024, 1, 1)] == (0, 5.0, None, None)
    assert got[None] == (None, None, None, None)


def test_session_recipe_sequences_case(spark):
    ts = dt.datetime.fromisoformat
    rows = [
        (1, "s1", ts("2024-01-01 10:10:00"), '{"event":"view_recipe","recipe_id":"1"}'),
        (2, "s1", ts("2024-01-01 10:20:00"), '{"event":"view_recipe","recipe_id":"2"}'),
        (2, "s1", ts("2024-01-01 10:20:00"), '{"event":"view_recipe","recipe_id":"2"}'),  # a copy
        (3, "s1", ts("2024-01-01 10:50:00"), '{"event":"VIEW_RECIPE","recipe_id":"2"}'),  # a re-view
        (4, "s1", ts("2024-01-01 11:05:00"), '{"event":"view_recipe","recipe_id":"3"}'),  # next hour
        (5, "s1", ts("2024-01-01 11:06:00"), '{"event":"search","query":"soup"}'),
        (6, "s1", ts("2024-01-01 11:07:00"), '{"event":"view_recipe","recipe_id":"1"}'),
        (7, "s2", ts("2024-01-01 09:00:00"), '{"event":"view_recipe","recipe_id":"1"}'),
        (12, "s2", ts("2024-01-01 09:00:30"), '{"event":"view_recipe"}'),
        (13, "s2", ts("2024-01-01 09:00:40"), "not json"),
        (8, "s2", ts("2024-01-01 09:01:00"), '{"event":"view_recipe","recipe_id":"2"}'),
        (9, "s2", ts("2024-01-01 09:02:00"), '{"event":"view_recipe","recipe_id":"1"}'),
        (10, None, ts("2024-01-01 09:00:00"), '{"event":"view_recipe","recipe_id":"3"}'),
        (11, None, ts("2024-01-01 09:01:00"), '{"event":"view_recipe","recipe_id":"1"}'),
        (14, "s3", None, '{"event":"view_recipe","recipe_id":"3"}'),
    ]
    recipes = [(1, "Pancakes", ["breakfast"]), (2, "Soup", None)]
    folder = _write(spark, {"website_activity": rows, "recipe": recipes})
    got = sorted(tuple(r) for r in activity.session_recipe_sequences(spark, folder).collect())
    assert got == [("1", "Pancakes", "2", "Soup", 2, 1.0),
                   ("2", "Soup", "1", "Pancakes", 1, 0.5),
                   ("2", "Soup", "3", None, 1, 0.5),
                   ("3", None, "1", "Pancakes", 1, 1.0)]


def test_supplier_capacity_case(spark):
    # Made-up places: two suppliers share Alpha, so customers near it tie between them.
    folder = _write(spark, {
        "us_cities": [("Alpha", "AA", "POINT(0 0)"), ("Beta", "BB", "POINT(1 0)"),
                      ("Gamma", "GG", "POINT(10 0)"), ("Nowhere", "NN", "bad")],
        "supplier_info": [(100, "S1", "Alpha", "AA"), (101, "S2", " alpha", "aa"),
                          (102, "S3", "Gamma", "GG"), (103, "S4", "Lost", "LL")],
        "customer_data": [(1, "a", "x", "a@x"), (2, "b", "y", "b@x"), (3, "c", "z", "c@x"),
                          (4, "d", "w", "d@x"), (5, "e", "v", "e@x")],
        "customer_address": [(11, 1, "Alpha", "AA"), (12, 2, "Beta", "BB"), (13, 3, "Gamma", "GG"),
                             (14, 4, "Nowhere", "NN")],
        "customer_survey": [(1, 1, True), (1, 2, True), (1, 3, False), (2, 1, False),
                            (3, 1, True), (3, 2, True), (3, 3, True), (4, 1, True)],
    })
    got = sorted(tuple(r) for r in locations.supplier_capacity(spark, folder).collect())
    assert got == [(100, "S1", 2, 1, 2, 1.0), (101, "S2", 2, 1, 2, 1.0),
                   (102, "S3", 1, 1, 3, 3.0), (103, "S4", 0, 0, 0, 0.0)]


def test_search_mean_of_huge_sessions_does_not_overflow(spark):
    from larder.operators import events as ev

    row = (dt.date(2024, 1, 1), "s1", 600_000_000, 400_000_000, 300_000_000)
    table = spark.createDataFrame([row], "day date, session_id string, rows long, s_views long, s_searches long")
    assert ev.daily_search_average(table).first().avg_search_count == 300_000_000


def test_single_quoted_payload_is_not_json(spark):
    from larder.functions import payload

    rows = spark.createDataFrame([("{'event':'search'}",), ('{"event":"search"}',)], "p string")
    assert [r.e for r in rows.select(payload.fields_text(rows.p, ["event"]).event.alias("e")).collect()] == [None, "search"]
