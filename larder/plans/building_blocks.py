"""Short jobs that each exercise one building block of the larger jobs on the real tables.

Every job here reads whole tables and returns a DataFrame whose meaning is
stated by the SQL file of the same name beside it. They document, and test,
how each operator and column function behaves on dirty data: place matching,
per-group ranking and pivots, the joins and aggregates the reports use, window
forms, and the scalar conversions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.casts import round_to_long, to_money
from larder.functions.geo import METRES_PER_MILE, MILES_PER_METRE, haversine_m, parse_point
from larder.functions.payload import is_view
from larder.functions.text import title_key, upper_key
from larder.functions.timecols import day_of, epoch_seconds
from larder.operators import events as ev
from larder.operators import places as pl
from larder.operators import ranking as rk
from larder.operators import tags as tg
from larder.sources import read_table, read_tables
from larder.sources.sinks import materialize


def _orders(spark, d):
    return read_table(spark, d, "orders")


def _lines(spark, d):
    return read_table(spark, d, "lineitem")


# Table-level operators -------------------------------------------------------

def match_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address matched to the distinct gazetteer on upper-cased, trimmed city and state."""
    addresses, cities = read_tables(spark, data_dir, "customer_address", "us_cities")
    m = pl.match_places(addresses, pl.distinct_gazetteer(cities), "customer_city", "customer_state")
    return m.select("address_id", "customer_id", "city", "state", "geo_location", "lon", "lat")


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid located address point, the nearest supplier location(s) in rounded miles."""
    addresses, suppliers, cities = read_tables(spark, data_dir, "customer_address", "supplier_info", "us_cities")
    gaz = pl.distinct_gazetteer(cities)
    pts = (pl.match_places(addresses, gaz, "customer_city", "customer_state").where(F.col("lon").isNotNull())
           .select("lon", "lat").distinct().withColumns({"p_lon": F.col("lon"), "p_lat": F.col("lat")}))
    sites = (pl.match_places(suppliers, gaz, "supplier_city", "supplier_state").where(F.col("lon").isNotNull())
             .select("supplier_id", F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat")).distinct())
    near = pl.nearest_sites(pts, sites, ["p_lon", "p_lat"], ["supplier_id", "site_lon", "site_lat"], 1, True,
                            lambda m: F.round(m * F.lit(MILES_PER_METRE), 2),
                            lambda s: (s + F.lit(0.005)) / F.lit(MILES_PER_METRE), item_key=["supplier_id"])
    return near.select(F.col("p_lon").alias("lon"), F.col("p_lat").alias("lat"), "supplier_id",
                       F.col("score").cast("decimal(8,2)").alias("distance_miles"))


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's three dearest orders, ties kept (rank)."""
    o = _orders(spark, data_dir).select("o_custkey", "o_orderkey", "o_totalprice")
    out = rk.top_n_per_group(o, ["o_custkey"], [F.col("o_totalprice").desc_nulls_last()], 3, ties=True)
    return out.withColumn("rank", F.col("rank").cast("int"))


def pivot_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's three dearest line prices spread into columns (missing ranks NULL)."""
    li = _lines(spark, data_dir).select("l_orderkey", "l_linenumber", "l_extendedprice")
    ranked = rk.top_n_per_group(li, ["l_orderkey"], [F.col("l_extendedprice").desc_nulls_last(),
                                                     F.col("l_linenumber").asc_nulls_last()], 3, ties=False)
    return rk.pivot_ranked(ranked, ["l_orderkey"], "rank", {"price_{i}": "l_extendedprice"}, 3, complete=False)


def first_tag_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surveyed customer's first preference with the first recipe carrying it (NULL if none)."""
    survey, tags, recipe = read_tables(spark, data_dir, "customer_survey", "recipe_tags", "recipe")
    prefs = tg.ranked_preferences(tg.survey_with_tags(survey, tags), "customer_id").select("customer_id", "pref_1")
    first = tg.first_recipe_per_tag(recipe).withColumnRenamed("tag", "pref_1")
    return prefs.join(first, "pref_1", "left").select("customer_id", "pref_1", "recipe_name")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event row with its day and the payload's event name and recipe id."""
    e = ev.parse_events(read_table(spark, data_dir, "website_activity"))
    return e.select("event_id", "session_id", "event_timestamp", "day", "event", "recipe_id")


def join_on_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics lined up on the spine of event days; missing metrics stay NULL."""
    events = ev.parse_events(read_table(spark, data_dir, "website_activity"))
    return ev.join_on_spine(events.select("day").distinct(), ev.daily_metrics(events))


def summarize_top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, latest date, order keys and total of their three dearest urgent lines."""
    from larder.plans.orders import _ranked_lines, _summary, urgent_lines

    customer, orders, lineitem = read_tables(spark, data_dir, "customer", "orders", "lineitem")
    ranked = _ranked_lines(urgent_lines(customer, orders, lineitem, None, "1-URGENT"), 3)
    return ranked.groupBy("customer_key").agg(*_summary(3))


# Scans, projections and filters ---------------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole orders table read with its declared schema."""
    return _orders(spark, data_dir)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "customer_data")
    return c.select(F.col("customer_id").alias("id"), F.col("last_name").alias("surname"), "email")


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A named intermediate read twice: orders per customer, kept when above the mean count."""
    per = _orders(spark, data_dir).groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"))
    mean = per.agg(F.avg("orders").alias("_mean"))
    return per.join(mean, F.col("orders") > F.col("_mean")).select("o_custkey", "orders")


def lateral_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """A column built on one computed just before it: price, then price with tax."""
    li = _lines(spark, data_dir).withColumn("price", to_money(F.col("l_extendedprice")))
    tax = F.col("l_tax").cast("decimal(4,2)")
    li = li.withColumn("price_with_tax", (F.col("price") * (1 + tax)).cast("decimal(12,2)"))
    return li.select("l_orderkey", "l_linenumber", "price", "price_with_tax")


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _orders(spark, data_dir)
    return o.where((F.col("o_orderpriority") == "1-URGENT") & (F.col("o_totalprice") <= 100000)).select(
        "o_orderkey", "o_totalprice")


def filter_and_or(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "customer")
    cond = ((F.col("c_mktsegment") == "AUTOMOBILE") & (F.col("c_acctbal") > 5000)) | (F.col("c_nationkey") == 3)
    return c.where(cond).select("c_custkey", "c_mktsegment", "c_nationkey")


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).where(F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")).select(
        "o_orderkey", "o_orderpriority")


def filter_ilike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose name matches view_recipe ignoring case, any character standing for ``_``."""
    e = ev.parse_events(read_table(spark, data_dir, "website_activity"))
    return e.where(is_view(F.col("event"))).select("event_id", "event")


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "customer_survey")
    label = F.when(F.col("is_active"), "active").when(~F.col("is_active"), "inactive")
    return s.select("customer_id", "tag_id", label.alias("state"))


def qualify_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest order (ties by order key), filtered on a window result."""
    w = Window.partitionBy("o_custkey").orderBy(F.col("o_orderdate").desc_nulls_last(), F.col("o_orderkey"))
    o = _orders(spark, data_dir).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return o.select("o_custkey", "o_orderkey", "o_orderdate")


# Joins -----------------------------------------------------------------------

def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    o, c = read_tables(spark, data_dir, "orders", "customer")
    return o.join(c, o.o_custkey == c.c_custkey).select("o_orderkey", "c_custkey", "c_mktsegment")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    c, a = read_tables(spark, data_dir, "customer_data", "customer_address")
    return c.join(a, "customer_id", "left").select("customer_id", "address_id", "customer_city")


def expression_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers joined to raw gazetteer rows on trimmed, upper-cased city and state."""
    s, g = read_tables(spark, data_dir, "supplier_info", "us_cities")
    cond = (upper_key(s.supplier_city) == upper_key(g.city_name)) & (upper_key(s.supplier_state) == upper_key(g.state_abbr))
    return s.join(g, cond).select("supplier_id", "city_name", "state_abbr", "geo_location")


def cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gazetteer row with the Chicago hub row(s) attached as a lookup."""
    gaz = pl.title_keyed_gazetteer(read_table(spark, data_dir, "us_cities"))
    hub = pl.anchor_pairs(gaz, [("hub", "Chicago", "IL")])
    return gaz.select("city", "state", "geo_location").crossJoin(hub)


def array_membership_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipe tag with every recipe whose trimmed tag list holds its trimmed property; NULL if none."""
    tags, recipe = read_tables(spark, data_dir, "recipe_tags", "recipe")
    held = recipe.select("recipe_id", F.explode(tg.tag_set(F.col("tag_list"))).alias("_t"))
    t = tags.withColumn("_t", F.trim("tag_property"))
    return t.join(held, "_t", "left").select("tag_id", "tag_property", "recipe_id")


def self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks 1, 2 and 3 of each order's dearest lines aligned by joining the ranking, made once, to itself."""
    li = _lines(spark, data_dir).select("l_orderkey", "l_linenumber", "l_extendedprice")
    r = rk.top_n_per_group(li, ["l_orderkey"], [F.col("l_extendedprice").desc_nulls_last(),
                                                F.col("l_linenumber").asc_nulls_last()], 3, ties=False)
    r = materialize(r)
    a, b, c = (r.where(F.col("rank") == i).select("l_orderkey", F.col("l_extendedprice").alias(f"price_{i}"))
               for i in (1, 2, 3))
    return a.join(b, "l_orderkey").join(c, "l_orderkey")


def flatten_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag-list element (NULL elements kept; NULL and empty lists give none)."""
    r = read_table(spark, data_dir, "recipe")
    return r.select("recipe_id", F.explode("tag_list").alias("value"))


# Aggregates ------------------------------------------------------------------

def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    e = ev.parse_events(read_table(spark, data_dir, "website_activity"))
    return e.groupBy("day", "event").agg(F.count(F.lit(1)).alias("rows"), F.count("recipe_id").alias("with_recipe"))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    e = ev.parse_events(read_table(spark, data_dir, "website_activity"))
    return e.groupBy("day").agg(F.count_distinct("session_id").alias("sessions"),
                                F.count_distinct("recipe_id").alias("recipes"))


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).groupBy("o_orderpriority").agg(
        F.round(F.avg("o_totalprice"), 6).alias("avg_price"))


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    li = _lines(spark, data_dir)
    return li.groupBy("l_returnflag").agg(F.sum(to_money(F.col("l_extendedprice"))).alias("total"))


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).groupBy("o_custkey").agg(F.max(day_of(F.col("o_orderdate"))).alias("latest"))


def string_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's order keys joined by ', ' in order-date, then key, order."""
    o = _orders(spark, data_dir)
    item = F.struct(F.col("o_orderdate"), F.col("o_orderkey"))
    keys = F.transform(F.array_sort(F.collect_list(item)), lambda x: x["o_orderkey"].cast("string"))
    return o.groupBy("o_custkey").agg(F.array_join(keys, ", ").alias("order_keys"))


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "customer_address")
    return a.select(upper_key(F.col("customer_city")).alias("city"),
                    upper_key(F.col("customer_state")).alias("state")).distinct()


# Windows ---------------------------------------------------------------------

def _order_window():
    return Window.partitionBy("o_custkey")


def window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _order_window().orderBy(F.col("o_totalprice").desc_nulls_last())
    return _orders(spark, data_dir).select("o_custkey", "o_orderkey", F.rank().over(w).cast("int").alias("rank"))


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _order_window().orderBy(F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey"))
    return _orders(spark, data_dir).select("o_custkey", "o_orderkey", F.row_number().over(w).cast("int").alias("seq"))


def window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's first and last order date.

    Written as a grouped aggregate joined back rather than a window: the same
    rows, but a customer with a huge number of orders is combined on the map
    side instead of sorted in one task.
    """
    o = _orders(spark, data_dir)
    b = o.groupBy(F.col("o_custkey").alias("_k")).agg(
        F.min("o_orderdate").alias("first_date"), F.max("o_orderdate").alias("last_date"))
    rows = o.select("o_custkey", "o_orderkey")
    return rows.join(b, rows.o_custkey.eqNullSafe(b._k)).drop("_k")


def window_conditional_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the order key of its customer's dearest order copied onto it."""
    w = _order_window().orderBy(F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey"))
    o = _orders(spark, data_dir).withColumn("_r", F.row_number().over(w))
    return o.select("o_custkey", "o_orderkey",
                    F.max(F.when(F.col("_r") == 1, F.col("o_orderkey"))).over(_order_window()).alias("top_order"))


def window_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the number of distinct priorities among its customer's orders.

    Spark has no distinct window aggregate, so the count is grouped and joined
    back NULL-safely, which also keeps a large customer's orders off one task.
    """
    o = _orders(spark, data_dir)
    n = o.groupBy(F.col("o_custkey").alias("_k")).agg(F.count_distinct("o_orderpriority").alias("priorities"))
    rows = o.select("o_custkey", "o_orderkey")
    return rows.join(n, rows.o_custkey.eqNullSafe(n._k)).drop("_k")


# Sorting ---------------------------------------------------------------------

def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "customer")
    return c.select("c_custkey", "c_acctbal").orderBy(F.col("c_acctbal").desc_nulls_last(), F.col("c_custkey"))


def top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    o = _orders(spark, data_dir).select("o_orderkey", "o_totalprice")
    return o.orderBy(F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey")).limit(k)


# Scalar functions ------------------------------------------------------------

def _customers(spark, d):
    return read_table(spark, d, "customer_data")


def str_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers(spark, data_dir).select("customer_id", F.upper("last_name").alias("value"))


def str_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers(spark, data_dir).select("customer_id", F.trim("email").alias("value"))


def str_initcap(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "customer_address")
    return a.select("address_id", title_key(F.col("customer_city")).alias("value"))


def str_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _customers(spark, data_dir)
    return c.select("customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("value"))


def date_trunc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "website_activity")
    return e.select("event_id", day_of(F.col("event_timestamp")).cast("timestamp_ntz").alias("day_start"))


def time_diff_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second boundaries crossed from the start of each event's day to the event."""
    e = read_table(spark, data_dir, "website_activity")
    start = day_of(F.col("event_timestamp")).cast("timestamp_ntz")
    return e.select("event_id", (epoch_seconds(F.col("event_timestamp")) - epoch_seconds(start)).cast("long")
                    .alias("seconds"))


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    e = ev.parse_events(read_table(spark, data_dir, "website_activity"), with_query=True)
    return e.select("event_id", "event", "recipe_id", "query")


def array_contains(spark: SparkSession, data_dir: str, tag: str = "vegan") -> DataFrame:
    r = read_table(spark, data_dir, "recipe")
    return r.select("recipe_id", F.array_contains("tag_list", tag).alias("has_tag"))


def geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer locations parsed to points and written back as WKT with fixed decimals."""
    g = read_table(spark, data_dir, "us_cities")
    lon, lat = parse_point(F.col("geo_location"))
    g = g.select("city_name", "state_abbr", "geo_location", lon.alias("lon"), lat.alias("lat"))
    wkt = F.when(F.col("lon").isNotNull(), F.format_string("POINT(%.6f %.6f)", "lon", "lat"))
    return g.withColumn("wkt", wkt)


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from every gazetteer row to the Chicago hub row(s)."""
    gaz = pl.title_keyed_gazetteer(read_table(spark, data_dir, "us_cities")).select(
        "city", "state", "geo_location", "lon", "lat")
    rows = gaz.crossJoin(pl.anchor_pairs(gaz, [("hub", "Chicago", "IL")]))
    return rows.select("city", "state", "geo_location",
                       haversine_m(F.col("lon"), F.col("lat"), F.col("hub_lon"), F.col("hub_lat")).alias("metres"))


def unit_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same distances in miles by both conversions used in the jobs."""
    d = geo_distance(spark, data_dir)
    return d.select("city", "state", "geo_location", (F.col("metres") * F.lit(MILES_PER_METRE)).alias("miles"),
                    (F.col("metres") / F.lit(float(METRES_PER_MILE))).alias("miles_1609"))


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("l_orderkey", "l_linenumber", round_to_long(F.col("l_quantity")).alias("qty"))


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("l_orderkey", "l_linenumber", to_money(F.col("l_extendedprice")).alias("price"))


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).select("o_orderkey", day_of(F.col("o_orderdate")).alias("order_date"))
