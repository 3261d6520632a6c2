"""Urgent order-line jobs over the customer, orders and lineitem tables.

Plan shape (all three jobs): the segment and priority filters run at the scans;
the small filtered customer side joins the urgent orders first, and only then
the large ``lineitem`` table (sort-merge or broadcast, chosen by AQE from the
runtime sizes). Ranking lines per customer is a window with a rank filter,
planned as ``WindowGroupLimit`` before and after the shuffle, so a customer
with a huge number of lines never ships more than three rows per map task. The
pivot and summary are one ``groupBy`` on the window's own partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.casts import round_to_long, to_money
from larder.operators.ranking import pivot_ranked, summarize_top_lines, top_n_per_group
from larder.sources import read_tables

PART_COLUMNS = {"part_{i}_key": "part_key", "part_{i}_quantity": "quantity", "part_{i}_price": "price"}


def urgent_lines(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                 segment: str | None, priority: str) -> DataFrame:
    """Line items of urgent orders whose customer exists (optionally in one segment)."""
    cust = customer.select(F.col("c_custkey").alias("customer_key"), F.col("c_mktsegment").alias("segment"))
    if segment is not None:
        cust = cust.where(F.lower("segment") == segment.lower())
    urgent = orders.where(F.lower("o_orderpriority") == priority.lower()).select(
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey"),
        F.to_date("o_orderdate").alias("order_date"),
    )
    cust_orders = urgent.join(cust, urgent.o_custkey == cust.customer_key).drop("o_custkey")
    lines = lineitem.select(
        F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key"),
        round_to_long(F.col("l_quantity")).alias("quantity"),
        to_money(F.col("l_extendedprice")).alias("price"),
    )
    return lines.join(cust_orders, "order_key")


def _ranked_lines(lines: DataFrame, n: int) -> DataFrame:
    order = [F.col("price").desc_nulls_last(), F.col("order_key").asc_nulls_last(),
             F.col("part_key").asc_nulls_last(), F.col("quantity").asc_nulls_last()]
    return top_n_per_group(lines, ["customer_key"], order, n, ties=False, rank_col="line_rank")


def _summary(n: int) -> list:
    return summarize_top_lines("line_rank", "order_date", "order_key", "price")


def top_urgent_lines(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                     segment: str = "AUTOMOBILE", priority: str = "1-URGENT",
                     n: int = 3, limit: int = 100) -> DataFrame:
    """The ``n`` highest-priced urgent lines of each customer in ``segment``.

    Lines are ranked per customer by price descending, then order key, part key
    and quantity; customers with fewer than ``n`` lines are dropped. The summary
    (latest order date, order keys joined by ', ' in rank order with repeats,
    total price) covers only the kept lines. The ``limit`` customers with the
    latest date are returned, ties by customer key.
    """
    ranked = _ranked_lines(urgent_lines(customer, orders, lineitem, segment, priority), n)
    spread = pivot_ranked(ranked, ["customer_key"], "line_rank", PART_COLUMNS, n, complete=True,
                          extra_aggs=_summary(n))
    cols = ["customer_key", "last_order_date", "order_numbers", "total_spent"] + [
        t.format(i=i) for i in range(1, n + 1) for t in PART_COLUMNS
    ]
    return spread.select(*cols).orderBy(F.col("last_order_date").desc_nulls_last(),
                                        F.col("customer_key").asc()).limit(limit)


def top_urgent_line_items(spark: SparkSession, data_dir: str, segment: str = "AUTOMOBILE",
                          priority: str = "1-URGENT", n: int = 3, limit: int = 100) -> DataFrame:
    """Entry point: three dearest urgent lines of the 100 latest automobile customers."""
    customer, orders, lineitem = read_tables(spark, data_dir, "customer", "orders", "lineitem")
    return top_urgent_lines(customer, orders, lineitem, segment, priority, n, limit)


def urgent_lines_all_customers(spark: SparkSession, data_dir: str, priority: str = "1-URGENT",
                               n: int = 3) -> DataFrame:
    """Top three urgent lines of every customer of every segment, no row limit.

    Customers with one or two urgent lines are kept with NULL part columns for
    the missing ranks; the summary covers the lines present.
    """
    customer, orders, lineitem = read_tables(spark, data_dir, "customer", "orders", "lineitem")
    ranked = _ranked_lines(urgent_lines(customer, orders, lineitem, None, priority), n)
    spread = pivot_ranked(
        ranked, ["customer_key"], "line_rank", PART_COLUMNS, n, complete=False,
        extra_aggs=[F.first("segment").alias("segment"), *_summary(n),
                    F.count(F.lit(1)).cast("int").alias("lines")],
    )
    cols = ["customer_key", "segment", "last_order_date", "order_numbers", "total_spent", "lines"] + [
        t.format(i=i) for i in range(1, n + 1) for t in PART_COLUMNS
    ]
    return spread.select(*cols)


def urgent_spend_by_segment(spark: SparkSession, data_dir: str, priority: str = "1-URGENT") -> DataFrame:
    """Urgent orders, lines and line value per normalised segment and order year.

    Distinct orders are counted by grouping on the order key first: the join
    output is already hash-partitioned by order key, so that first aggregate
    needs no extra shuffle and no distinct-aggregate expansion.
    """
    customer, orders, lineitem = read_tables(spark, data_dir, "customer", "orders", "lineitem")
    urgent = orders.where(F.lower("o_orderpriority") == priority.lower()).select(
        "o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    cust = customer.select("c_custkey", F.trim(F.upper("c_mktsegment")).alias("segment"))
    lines = lineitem.select("l_orderkey", to_money(F.col("l_extendedprice")).alias("price"))
    joined = (urgent.join(cust, urgent.o_custkey == cust.c_custkey)
              .join(lines, F.col("o_orderkey") == F.col("l_orderkey")))
    per_order = joined.groupBy("segment", "year", "o_orderkey").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"))
    return per_order.groupBy("segment", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines"),
        F.sum("p").cast("decimal(20,2)").alias("total_price"),
    )
