import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from larder.plans import orders as jobs
from larder.sources import SCHEMAS


def test_top_urgent_ordered_and_limited(spark, sf001):
    rows = jobs.top_urgent_line_items(spark, sf001).collect()
    assert len(rows) == 100
    dates = [r.last_order_date for r in rows]
    assert dates == sorted(dates, reverse=True)
    for r in rows:
        assert r.total_spent == r.part_1_price + r.part_2_price + r.part_3_price
        assert r.part_1_price >= r.part_2_price >= r.part_3_price


def _hand_tables(spark):
    cust = spark.createDataFrame(
        [(1, "c1", 0, 0.0, "AUTOMOBILE"), (2, "c2", 0, 0.0, "automobile"), (3, "c3", 0, 0.0, "BUILDING")],
        SCHEMAS["customer"])
    d = lambda s: dt.datetime.fromisoformat(s)
    orders = spark.createDataFrame(
        [(10, 1, "O", 0.0, d("1995-01-01"), "1-URGENT"), (11, 1, "O", 0.0, d("1995-02-01"), "1-urgent"),
         (12, 1, "O", 0.0, d("1995-03-01"), "1-URGENT"), (13, 2, "O", 0.0, d("1995-01-01"), "1-URGENT"),
         (14, 3, "O", 0.0, d("1995-01-01"), "1-URGENT"), (15, 1, "O", 0.0, d("1999-01-01"), "2-HIGH")],
        SCHEMAS["orders"])
    li = lambda o, p, q, price: (o, p, 0, 1, q, price, 0.0, 0.0, "A", "F", None)
    lines = spark.createDataFrame(
        [li(10, 1, 1.0, 300.0), li(10, 2, 2.0, 200.0), li(11, 3, 3.0, 100.0), li(12, 4, 4.0, 50.0),
         li(13, 5, 1.0, 10.0), li(13, 6, 1.0, 10.0), li(14, 7, 1.0, 1.0), li(14, 8, 1.0, 2.0),
         li(14, 9, 1.0, 3.0), li(15, 9, 1.0, 9999.0)],
        SCHEMAS["lineitem"])
    return cust, orders, lines


def test_hand_worked_case(spark):
    cust, orders, lines = _hand_tables(spark)
    rows = jobs.top_urgent_lines(cust, orders, lines).collect()
    assert [tuple(r) for r in rows] == [(
        1, dt.date(1995, 2, 1), "10, 10, 11", Decimal("600.00"),
        1, 1, Decimal("300.00"), 2, 2, Decimal("200.00"), 3, 3, Decimal("100.00"))]


def test_ties_broken_by_order_then_part(spark):
    cust, orders, lines = _hand_tables(spark)
    li = lambda o, p, price: (o, p, 0, 1, 1.0, price, 0.0, 0.0, "A", "F", None)
    tied = spark.createDataFrame([li(12, 9, 5.0), li(11, 8, 5.0), li(11, 7, 5.0), li(10, 1, 5.0)],
                                 SCHEMAS["lineitem"])
    r = jobs.top_urgent_lines(cust, orders, tied).collect()[0]
    assert (r.part_1_key, r.part_2_key, r.part_3_key) == (1, 7, 8)
    assert r.order_numbers == "10, 11, 11"
