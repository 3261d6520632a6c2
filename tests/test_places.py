"""Place operators on small hand-built inputs: matching, grid search, far-pair check, hub distances."""

import math
import random

import pytest
from pyspark.sql import functions as F

from larder.functions.geo import MILES_PER_METRE
from larder.operators import places as pl
from larder.plans import locations
from larder.sources import SCHEMAS


def _miles(a, b):
    lo1, la1, lo2, la2 = map(math.radians, (*a, *b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h))) * MILES_PER_METRE


def test_grid_search_matches_brute_force_worldwide(spark):
    rnd = random.Random(5)
    pts = [(i, rnd.uniform(-180, 180), rnd.uniform(-89.9, 89.9)) for i in range(300)]
    sites = [(j, rnd.uniform(-180, 180), rnd.uniform(-89.9, 89.9)) for j in range(40)]
    p = spark.createDataFrame(pts, "pid long, lon double, lat double")
    s = spark.createDataFrame(sites, "sid long, site_lon double, site_lat double")
    got = pl.nearest_sites(p, s, ["pid"], ["sid"], 3, False, lambda m: F.round(m * MILES_PER_METRE, 2),
                           lambda sc: (sc + 0.005) / MILES_PER_METRE).collect()
    by = {}
    for r in got:
        by.setdefault(r.pid, []).append((r.rank, r.sid))
    for pid, lon, lat in pts:
        want = sorted((round(_miles((lon, lat), (a, b)), 2), sid) for sid, a, b in sites)[:3]
        assert [sid for _, sid in sorted(by[pid])] == [sid for _, sid in want]


def _tables(spark, cities, customers, addresses, suppliers):
    return (spark.createDataFrame(customers, SCHEMAS["customer_data"]),
            spark.createDataFrame(addresses, SCHEMAS["customer_address"]),
            spark.createDataFrame(suppliers, SCHEMAS["supplier_info"]),
            spark.createDataFrame(cities, SCHEMAS["us_cities"]))


def test_nearest_supplier_hand_worked(spark):
    cities = [("A", "XX", "POINT(0 0)"), ("B", "XX", "POINT(1 0)"), ("C", "XX", "POINT(-1 0)"),
              ("D", "XX", "POINT(3 0)")]
    customers = [(1, "f", "l", "e"), (2, "f", "l", "e"), (3, "f", "l", "e"), (4, "f", "l", "e")]
    addresses = [(11, 1, " a ", "xx"), (12, 2, "D", "XX"), (13, 3, "Z", "XX")]
    suppliers = [(10, "s10", "b", "XX"), (20, "s20", "C", "xx")]
    pairs = locations.nearest_supplier_pairs(*_tables(spark, cities, customers, addresses, suppliers))
    got = sorted((r.customer_id, r.supplier_id, round(r.metres * MILES_PER_METRE, 2)) for r in pairs.collect())
    assert got == [(1, 10, 69.09), (1, 20, 69.09), (2, 10, 138.19)]


def test_far_pair_is_an_error(spark):
    cities = [("A", "XX", "POINT(0 0)"), ("B", "XX", "POINT(179 1)")]
    tables = _tables(spark, cities, [(1, "f", "l", "e")], [(11, 1, "A", "XX")], [(10, "s", "B", "XX")])
    with pytest.raises(ValueError):
        locations.nearest_supplier_pairs(*tables)


def test_invalid_location_ties_at_null_with_every_supplier(spark):
    cities = [("A", "XX", "N/A"), ("B", "XX", "POINT(1 0)"), ("C", "XX", "POINT(2 0)")]
    tables = _tables(spark, cities, [(1, "f", "l", "e")], [(11, 1, "A", "XX")],
                     [(10, "s", "B", "XX"), (20, "t", "C", "XX")])
    got = sorted((r.customer_id, r.supplier_id, r.metres) for r in locations.nearest_supplier_pairs(*tables).collect())
    assert got == [(1, 10, None), (1, 20, None)]


def test_parse_point_rejects_malformed(spark):
    vals = ["POINT(-97.1 32.7)", "POINT()", "POINT(-97.1 abc)", "LINESTRING(0 0, 1 1)", "N/A", "", None,
            "POINT(200 10)", "POINT(1  2)"]
    df = spark.createDataFrame([(v,) for v in vals], "g string")
    lon, lat = pl.parse_point(F.col("g"))
    got = [(r.lon, r.lat) for r in df.select(lon.alias("lon"), lat.alias("lat")).collect()]
    assert got[0] == (-97.1, 32.7) and all(g == (None, None) for g in got[1:])


def test_region_filter_keeps_overlaps_once(spark):
    rows = [(1, 1, " brownsville ", "tx "), (2, 2, "CONCORD", "ky"), (3, 3, "Concord", "CA"),
            (4, 4, "pleasant hill", "CA"), (5, 5, "Brownsville", None), (6, 6, "Arlington", "VA")]
    df = spark.createDataFrame(rows, SCHEMAS["customer_address"])
    got = sorted(r.address_id for r in pl.filter_regions(df).collect())
    assert got == [1, 2, 4, 5]
