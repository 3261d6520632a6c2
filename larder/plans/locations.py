"""Jobs that place customers and suppliers on the gazetteer and measure distances.

Matching rules: the nearest-supplier family matches upper-cased, trimmed city
and state against a gazetteer made distinct on (upper city, upper state,
location) before trimming, so space variants and second locations of a place
each match (and multiply rows). The hub family keys cities by title case and
does not de-duplicate the gazetteer. Distances are great-circle metres on a
sphere of radius 6,371,008.8 m; NULL, malformed or out-of-range locations give
NULL distances.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.geo import MILES_PER_METRE, haversine_m, miles_2dp, whole_miles
from larder.functions.text import blank_to_null, upper_key
from larder.operators import places as pl
from larder.operators import tags as tg
from larder.operators.spelling import correct_places, spaced_key
from larder.sources import read_table, read_tables
from larder.sources.sinks import job_dir, materialize, write_and_read

# Smallest unrounded mileage that rounds to 10,000.00, the first value decimal(6,2) cannot hold.
MAX_MILES_2DP = 9999.995
TITLE_HUBS = (("chicago", "Chicago", "IL"), ("gary", "Gary", "IN"))


def _score(metres: Column) -> Column:
    """Ranked distance score: miles rounded half-up to hundredths."""
    return F.round(metres * F.lit(MILES_PER_METRE), 2)


def _score_limit_m(score: Column) -> Column:
    """Metres at and beyond which the rounded score exceeds ``score``."""
    return (score + F.lit(0.005)) / F.lit(MILES_PER_METRE)


def located_customers(customers: DataFrame, addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per (address of a known customer, matching distinct gazetteer row)."""
    known = addresses.join(customers.select("customer_id"), "customer_id", "left_semi")
    m = pl.match_places(known, pl.distinct_gazetteer(cities), "customer_city", "customer_state")
    return m.select("customer_id", "address_id", "city", "state", "geo_location", "lon", "lat")


def located_suppliers(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per (supplier, matching distinct gazetteer row)."""
    m = pl.match_places(suppliers, pl.distinct_gazetteer(cities), "supplier_city", "supplier_state")
    return m.select("supplier_id", "supplier_name", "city", "state", "geo_location", "lon", "lat")


def locate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shared located-customers table and return it."""
    customers, addresses, cities = read_tables(spark, data_dir, "customer_data", "customer_address", "us_cities")
    located = located_customers(customers, addresses, cities)
    return write_and_read(located, f"{job_dir(spark, 'locate_customers', data_dir)}/located_customers")


def nearest_supplier_pairs(customers: DataFrame, addresses: DataFrame, suppliers: DataFrame,
                           cities: DataFrame) -> DataFrame:
    """Every (customer address match, supplier match) pair at the customer's least rounded distance.

    Distances are searched per distinct customer location, never per customer:
    customers sharing a place share one search. A customer with several
    locations keeps the pairs at the least over all of them; ties are all
    kept. Repeated matches repeat rows. Any pair 10,000 miles or more apart is
    an error, found without pairing everyone (see ``some_pair_at_least``). A customer whose every pair has a NULL
    distance (no valid location, or no located supplier with one) ties at
    NULL with all supplier matches, which are then all returned.
    """
    loc = located_customers(customers, addresses, cities)
    sup = located_suppliers(suppliers, cities)
    sites = (sup.where(F.col("lon").isNotNull())
             .groupBy("supplier_id", F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat"))
             .agg(F.count(F.lit(1)).alias("_copies")))
    points = materialize(loc.where(F.col("lon").isNotNull()).select("lon", "lat").distinct()
                         .withColumns({"p_lon": F.col("lon"), "p_lat": F.col("lat")}))
    site_points = materialize(sites.select("supplier_id", "site_lon", "site_lat"))
    if pl.some_pair_at_least(points, site_points, MAX_MILES_2DP / MILES_PER_METRE):
        raise ValueError("a customer and a supplier are 10,000 miles or more apart; distance_miles cannot hold it")
    near = pl.nearest_sites(points, site_points, ["p_lon", "p_lat"], ["supplier_id", "site_lon", "site_lat"], 1, True,
                            _score, _score_limit_m, inputs_written=True)
    near = near.join(sites, ["supplier_id", "site_lon", "site_lat"])
    pairs = loc.join(near, (loc.lon == near.p_lon) & (loc.lat == near.p_lat))
    best = F.min("score").over(Window.partitionBy("customer_id"))
    pairs = pairs.withColumn("_best", best).where(F.col("score") == F.col("_best"))
    valid = pairs.select("customer_id", "supplier_id", "metres",
                         F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_one"))
    valid = valid.drop("_one")
    without = loc.join(valid.select("customer_id").distinct(), "customer_id", "left_anti").select("customer_id")
    all_null = without.crossJoin(sup.select("supplier_id")).withColumn("metres", F.lit(None).cast("double"))
    return valid.unionByName(all_null)


def nearest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each locatable customer, the nearest supplier(s) in miles to two decimals."""
    customers, addresses, suppliers, cities = read_tables(
        spark, data_dir, "customer_data", "customer_address", "supplier_info", "us_cities")
    pairs = nearest_supplier_pairs(customers, addresses, suppliers, cities)
    out = (pairs.join(customers, "customer_id")
           .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id"))
    return out.select("customer_id", "first_name", "last_name", "email", "supplier_id", "supplier_name",
                      miles_2dp(F.col("metres"), 6).alias("distance_miles")).orderBy(
        F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last())


def recommend_recipes(customers: DataFrame, addresses: DataFrame, cities: DataFrame, survey: DataFrame,
                      tags: DataFrame, recipes: DataFrame, n_prefs: int = 3) -> DataFrame:
    """First ``n_prefs`` preferences per eligible customer and one recipe carrying the first.

    Each matching address is one eligibility row, and every row meets all of
    the customer's survey rows, so with ``m`` matching addresses each survey row
    counts ``m`` times. Instead of building that product, ranks are computed
    once on the survey rows and scaled: a row of single rank ``r`` has rank
    ``1 + m * (r - 1)`` in the multiplied set, which reproduces gaps such as
    1, 1, 3 exactly.
    """
    keys = pl.gazetteer_keys(cities)
    a = addresses.select("customer_id", upper_key(F.col("customer_city")).alias("city"),
                         upper_key(F.col("customer_state")).alias("state"))
    m = a.join(keys, ["city", "state"]).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_m"))
    m = m.join(customers.select("customer_id"), "customer_id", "left_semi")
    rows = tg.survey_with_tags(survey.select("customer_id", "tag_id"), tags).join(m, "customer_id")
    w = Window.partitionBy("customer_id").orderBy(F.col("tag_property").asc_nulls_last())
    # The limit on the plain rank, which is never above the scaled one, lets Spark cut groups before the shuffle.
    ranked = rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n_prefs)
    ranked = ranked.withColumn("_rank", 1 + F.col("_m") * (F.col("_rank") - 1)).where(F.col("_rank") <= n_prefs)
    prefs = tg.pivot_ranked(ranked, ["customer_id"], "_rank", {"pref_{i}": F.trim("tag_property")},
                            n_prefs, complete=False)
    first = tg.first_recipe_per_tag(recipes).withColumnRenamed("tag", "pref_1")
    out = prefs.join(first, "pref_1", "left").join(customers, "customer_id")
    return out.select("customer_id", "email", "first_name", *[f"pref_{i}" for i in range(1, n_prefs + 1)],
                      "recipe_name")


def recipe_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, addresses, cities, survey, tags, recipes = read_tables(
        spark, data_dir, "customer_data", "customer_address", "us_cities", "customer_survey",
        "recipe_tags", "recipe")
    return recommend_recipes(customers, addresses, cities, survey, tags, recipes).orderBy(
        F.col("email").asc_nulls_last())


def _with_hub_distances(df: DataFrame, gaz: DataFrame, hubs=TITLE_HUBS) -> DataFrame:
    """Attach whole-mile distances to each hub row combination (none if a hub is missing).

    The hub table holds one row per combination of gazetteer rows keyed by the
    hubs (one row in a clean gazetteer), so attaching it multiplies rows
    only by that count.
    """
    out = df.crossJoin(pl.anchor_pairs(gaz, hubs))
    for prefix, _, _ in hubs:
        out = out.withColumn(f"{prefix}_distance_miles", whole_miles(
            haversine_m(F.col("lon"), F.col("lat"), F.col(f"{prefix}_lon"), F.col(f"{prefix}_lat"))))
    return out


def impacted_customers(spark: SparkSession, data_dir: str, hubs=TITLE_HUBS, regions=pl.TARGET_REGIONS) -> DataFrame:
    """Customers in the target cities with an active preference, with hub distances.

    ``hubs`` lists (column prefix, title-cased city, state), ``regions``
    (title-cased cities, state or None for any).
    """
    customers, addresses, survey, cities = read_tables(
        spark, data_dir, "customer_data", "customer_address", "customer_survey", "us_cities")
    gaz = pl.title_keyed_gazetteer(cities)
    targets = pl.filter_regions(addresses, regions)
    named = customers.select("customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"))
    counts = tg.active_counts(survey)
    rows = (targets.join(named, "customer_id").join(counts, "customer_id")
            .join(gaz.select("city", "state", "lon", "lat"), ["city", "state"]))
    out = _with_hub_distances(rows, gaz, hubs)
    return out.select("customer_name", F.col("city").alias("customer_city"), F.col("state").alias("customer_state"),
                      "food_pref_count", *(f"{prefix}_distance_miles" for prefix, _, _ in hubs))


def anchor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-mile distances from every matched gazetteer row to both hubs, with its customer count."""
    addresses, cities = read_tables(spark, data_dir, "customer_address", "us_cities")
    gaz = pl.title_keyed_gazetteer(cities)
    a = addresses.select("customer_id", pl.title_key(F.col("customer_city")).alias("city"),
                         upper_key(F.col("customer_state")).alias("state"))
    per_key = a.groupBy("city", "state").agg(F.count_distinct("customer_id").alias("customers"))
    rows = gaz.join(per_key, ["city", "state"])
    out = _with_hub_distances(rows, gaz)
    return out.select("city", "state", "geo_location", "customers", "chicago_distance_miles", "gary_distance_miles")


def filter_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.filter_regions(read_table(spark, data_dir, "customer_address"))


def gazetteer_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standardised gazetteer and return it."""
    places = pl.gazetteer_places(read_table(spark, data_dir, "us_cities"))
    return write_and_read(places, f"{job_dir(spark, 'gazetteer_places', data_dir)}/places")


def unlocated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, addresses, cities = read_tables(spark, data_dir, "customer_data", "customer_address", "us_cities")
    keys = pl.gazetteer_keys(cities).withColumn("_hit", F.lit(1))
    a = addresses.select("customer_id", upper_key(F.col("customer_city")).alias("city"),
                         upper_key(F.col("customer_state")).alias("state"))
    per = a.join(keys, ["city", "state"], "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("address_count"), F.count("_hit").alias("_hits"))
    out = customers.select("customer_id").join(per, "customer_id", "left")
    out = out.where(F.coalesce(F.col("_hits"), F.lit(0)) == 0)
    count = F.coalesce(F.col("address_count"), F.lit(0)).cast("long")
    return out.select("customer_id", F.when(count == 0, "no_address").otherwise("no_match").alias("reason"),
                      count.alias("address_count"))


def unlocated_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    suppliers, cities = read_tables(spark, data_dir, "supplier_info", "us_cities")
    keys = pl.gazetteer_keys(cities)
    s = suppliers.withColumns({"city": upper_key(F.col("supplier_city")), "state": upper_key(F.col("supplier_state"))})
    return s.join(keys, ["city", "state"], "left_anti").select(
        "supplier_id", "supplier_name", "supplier_city", "supplier_state")


def repair_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a correction for every address and supplier that matches no gazetteer place.

    ``status`` is ``corrected`` if one place fits best, ``ambiguous`` if
    several do and ``unknown`` if none does; only a corrected row has a city
    and state. Each distinct misspelling is looked up once.
    """
    addresses, suppliers, cities = read_tables(spark, data_dir, "customer_address", "supplier_info", "us_cities")
    given = addresses.select(F.lit("customer_address").alias("source"), F.col("address_id").alias("row_id"),
                             F.col("customer_city").alias("given_city"), F.col("customer_state").alias("given_state"))
    given = given.unionByName(suppliers.select(
        F.lit("supplier_info").alias("source"), F.col("supplier_id").alias("row_id"),
        F.col("supplier_city").alias("given_city"), F.col("supplier_state").alias("given_state")))
    lost = given.withColumns({"city": upper_key(F.col("given_city")), "state": upper_key(F.col("given_state"))}).join(
        pl.gazetteer_keys(cities), ["city", "state"], "left_anti")
    lost = lost.withColumns({"city": spaced_key(F.col("given_city")), "state": spaced_key(F.col("given_state"))})
    gazetteer = cities.select(spaced_key(F.col("city_name")).alias("city"), spaced_key(F.col("state_abbr")).alias("state"))
    known = correct_places(lost.select("city", "state"), gazetteer).withColumnsRenamed({"city": "_city", "state": "_state"})
    single = F.col("candidates") == 1
    out = lost.join(known, (F.col("city") == F.col("_city")) & F.col("state").eqNullSafe(F.col("_state")), "left").select(
        "source", "row_id", "given_city", "given_state",
        F.when(single, "corrected").when(F.col("candidates") > 1, "ambiguous").otherwise("unknown").alias("status"),
        F.when(single, F.col("right_city")).alias("city"), F.when(single, F.col("right_state")).alias("state"))
    return write_and_read(out, f"{job_dir(spark, 'repair_places', data_dir)}/places")


def _supplier_sites(suppliers: DataFrame, places: DataFrame) -> DataFrame:
    s = suppliers.select("supplier_id", upper_key(F.col("supplier_city")).alias("city"),
                         upper_key(F.col("supplier_state")).alias("state"))
    return s.join(places, ["city", "state"]).select(
        "supplier_id", F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat")).distinct()


def nearest_supplier_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid place, the supplier(s) at the least rounded distance, ties kept."""
    cities, suppliers = read_tables(spark, data_dir, "us_cities", "supplier_info")
    places = pl.valid_places(cities)
    sites = _supplier_sites(suppliers, places)
    points = places.withColumns({"p_city": F.col("city"), "p_state": F.col("state"),
                                 "p_lon": F.col("lon"), "p_lat": F.col("lat")})
    near = pl.nearest_sites(points, sites, ["p_city", "p_state", "p_lon", "p_lat"],
                            ["supplier_id", "site_lon", "site_lat"], 1, True, _score, _score_limit_m,
                            item_key=["supplier_id"])
    return near.select(F.col("p_city").alias("city"), F.col("p_state").alias("state"), F.col("p_lon").alias("lon"),
                       F.col("p_lat").alias("lat"), "supplier_id", miles_2dp(F.col("metres"), 8).alias("distance_miles"))


def nearest_customers_per_supplier(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each located supplier, the ``n`` closest located customers, ties by customer id.

    Only the ``n`` smallest customer ids at each location can ever be chosen
    (any other customer there is beaten by ``n`` who are at least as close and
    have smaller ids), so each location is cut to those before the search; the
    cut is a window limit that runs before the shuffle, so a location holding
    a third of all customers costs ``n`` rows per task.
    """
    customers, addresses, suppliers, cities = read_tables(
        spark, data_dir, "customer_data", "customer_address", "supplier_info", "us_cities")
    loc = (located_customers(customers, addresses, cities).where(F.col("lon").isNotNull())
           .select("customer_id", F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat")).distinct())
    w = Window.partitionBy("site_lon", "site_lat").orderBy("customer_id")
    sites = loc.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    sup = located_suppliers(suppliers, cities).where(F.col("lon").isNotNull()).select(
        "supplier_id", "lon", "lat").distinct()
    points = sup.withColumns({"p_lon": F.col("lon"), "p_lat": F.col("lat")})
    near = pl.nearest_sites(points, sites, ["supplier_id", "p_lon", "p_lat"], ["customer_id", "site_lon", "site_lat"],
                            n, False, _score, _score_limit_m, item_key=["customer_id"])
    per = near.groupBy("supplier_id", "customer_id").agg(F.min("metres").alias("metres"))
    per = per.withColumn("score", _score(F.col("metres")))
    w2 = Window.partitionBy("supplier_id").orderBy(F.col("score").asc(), F.col("customer_id").asc())
    top = per.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)
    return top.select("supplier_id", "rank", "customer_id", miles_2dp(F.col("metres"), 8).alias("distance_miles"))


def supplier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers each supplier is nearest to, and their mean least distance."""
    customers, addresses, suppliers, cities = read_tables(
        spark, data_dir, "customer_data", "customer_address", "supplier_info", "us_cities")
    pairs = nearest_supplier_pairs(customers, addresses, suppliers, cities).select(
        "supplier_id", "customer_id", miles_2dp(F.col("metres"), 6).alias("d")).distinct()
    per = pairs.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("customers"),
                                           F.avg(F.col("d").cast("double")).alias("avg_distance_miles"))
    out = suppliers.select("supplier_id").join(per, "supplier_id", "left")
    return out.select("supplier_id", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                      "avg_distance_miles")


def places_within_radius(spark: SparkSession, data_dir: str, radius_miles: float = 25.0,
                         cell_deg: float = 0.5) -> DataFrame:
    """All unordered pairs of different valid places within ``radius_miles`` (unrounded).

    Each place looks only at the grid cells its radius can reach: one cell up
    and down in latitude (the cell edge exceeds the radius) and as many
    longitude cells as the radius spans at its latitude, so the work grows with
    the number of close pairs, not with the square of the places.
    """
    places = pl.valid_places(read_table(spark, data_dir, "us_cities"))
    radius_m = radius_miles / MILES_PER_METRE
    ang = radius_m / pl.EARTH_RADIUS_M
    if math.degrees(ang) >= cell_deg:
        raise ValueError("cell_deg must exceed the radius in degrees of arc")
    n_lat, n_lon = round(180 / cell_deg), round(360 / cell_deg)
    i = pl.cell_index(F.col("lat"), 90.0, cell_deg)
    j = pl.cell_index(F.col("lon"), 180.0, cell_deg)
    cos_lat = F.cos(F.radians("lat"))
    span = F.when(cos_lat > math.sin(ang), F.degrees(F.asin(F.lit(math.sin(ang)) / cos_lat)))
    lo = F.when(span.isNull(), F.lit(0)).otherwise(F.floor((F.col("lon") + 180.0 - span) / cell_deg))
    hi = F.when(span.isNull(), F.lit(n_lon - 1)).otherwise(F.floor((F.col("lon") + 180.0 + span) / cell_deg))
    cells_j = F.transform(F.sequence(lo.cast("long"), hi.cast("long")), lambda x: F.pmod(x, F.lit(n_lon)))
    cells_i = F.filter(F.sequence(i - 1, i + 1), lambda x: (x >= 0) & (x < n_lat))
    a = places.select(F.col("city").alias("city_a"), F.col("state").alias("state_a"), F.col("lon").alias("lon_a"),
                      F.col("lat").alias("lat_a"), F.explode(cells_i).alias("ci"), cells_j.alias("_cj"))
    a = a.select("*", F.explode(F.array_distinct("_cj")).alias("cj")).drop("_cj")
    b = places.select(F.col("city").alias("city_b"), F.col("state").alias("state_b"), F.col("lon").alias("lon_b"),
                      F.col("lat").alias("lat_b"), i.alias("ci"), j.alias("cj"))
    pairs = a.join(b, ["ci", "cj"])
    before = F.struct("state_a", "city_a", "lon_a", "lat_a") < F.struct("state_b", "city_b", "lon_b", "lat_b")
    pairs = pairs.where(before).withColumn(
        "distance_miles", haversine_m(F.col("lon_a"), F.col("lat_a"), F.col("lon_b"), F.col("lat_b"))
        * F.lit(MILES_PER_METRE))
    return pairs.where(F.col("distance_miles") <= radius_miles).select(
        "city_a", "state_a", "lon_a", "lat_a", "city_b", "state_b", "lon_b", "lat_b", "distance_miles")


def customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, addresses = read_tables(spark, data_dir, "customer_data", "customer_address")
    a = addresses.join(customers.select("customer_id"), "customer_id", "left_semi")
    a = a.withColumn("state", blank_to_null(upper_key(F.col("customer_state"))))
    per = a.groupBy("state", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("state").agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("addresses"))


def place_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, addresses, cities, survey = read_tables(
        spark, data_dir, "customer_data", "customer_address", "us_cities", "customer_survey")
    loc = located_customers(customers, addresses, cities).select("city", "state", "customer_id").distinct()
    active = survey.where(F.col("is_active")).select("customer_id").distinct().withColumn("_a", F.lit(1))
    per = loc.join(active, "customer_id", "left")
    return per.groupBy("city", "state").agg(F.count(F.lit(1)).alias("customers"),
                                            F.count("_a").alias("active_customers"))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide row per customer: addresses, places, preferences, nearest distance."""
    customers, addresses, cities, survey, tags, suppliers = read_tables(
        spark, data_dir, "customer_data", "customer_address", "us_cities", "customer_survey", "recipe_tags",
        "supplier_info")
    n_addr = addresses.groupBy("customer_id").agg(F.count(F.lit(1)).alias("address_count"))
    places = (located_customers(customers, addresses, cities).select("customer_id", "city", "state").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("located_places")))
    active = tg.active_counts(survey)
    pref = tg.ranked_preferences(tg.survey_with_tags(survey, tags), "customer_id").select("customer_id", "pref_1")
    near = (nearest_supplier_pairs(customers, addresses, suppliers, cities)
            .groupBy("customer_id").agg(F.min("metres").alias("_m")))
    out = (customers.select("customer_id").join(n_addr, "customer_id", "left").join(places, "customer_id", "left")
           .join(active, "customer_id", "left").join(pref, "customer_id", "left").join(near, "customer_id", "left"))
    out = out.select(
        "customer_id", F.coalesce("address_count", F.lit(0)).cast("long").alias("address_count"),
        F.coalesce("located_places", F.lit(0)).cast("long").alias("located_places"),
        F.coalesce("food_pref_count", F.lit(0)).cast("long").alias("active_prefs"), "pref_1",
        miles_2dp(F.col("_m"), 6).alias("nearest_distance_miles"))
    return write_and_read(out, f"{job_dir(spark, 'customer_profile', data_dir)}/profile")


def supplier_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery load per supplier: the customers it is nearest to, weighted by their active preferences.

    Built on the nearest-supplier pairs, for balancing deliveries between
    suppliers. A customer's demand is its number of active survey rows; a
    customer tied between several nearest suppliers splits that demand evenly
    among them (``load``), while ``customers``, ``active_customers`` and
    ``active_preferences`` count the customer fully at each. Customers with no
    known distance (no valid location) are left out. One row per supplier of
    ``supplier_info``; a supplier nearest to no one has zeros.
    """
    customers, addresses, suppliers, cities, survey = read_tables(
        spark, data_dir, "customer_data", "customer_address", "supplier_info", "us_cities", "customer_survey")
    pairs = (nearest_supplier_pairs(customers, addresses, suppliers, cities)
             .where(F.col("metres").isNotNull()).select("supplier_id", "customer_id").distinct())
    pairs = pairs.withColumn("_ties", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
    demand = pairs.join(tg.active_counts(survey), "customer_id", "left")
    k = F.col("food_pref_count")
    per = demand.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(k > 0, 1)).alias("active_customers"),
        F.sum(k).alias("active_preferences"),
        F.sum(F.coalesce(k, F.lit(0)) / F.col("_ties")).alias("load"))
    out = suppliers.select("supplier_id", "supplier_name").join(per, "supplier_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "supplier_id", "supplier_name",
        F.coalesce("customers", zero).alias("customers"),
        F.coalesce("active_customers", zero).alias("active_customers"),
        F.coalesce("active_preferences", zero).alias("active_preferences"),
        F.round(F.coalesce("load", F.lit(0.0)), 6).alias("load"))
