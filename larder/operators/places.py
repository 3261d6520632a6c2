"""Place matching, hub distances, region filters and exact nearest-neighbour search.

Gazetteer matching joins on normalised (city, state) keys. The gazetteer is a
fixed-size dimension, so Spark's size-checked broadcast (and AQE at runtime)
turns these joins into broadcasts without a hint.

Nearest-neighbour search never pairs every point with every site. Points and
sites are bucketed into grid cells; each point looks only at the sites in the
3 x 3 block of cells around it, over a short schedule of coarsening cell
sizes. A point is settled at the first size where a proven lower bound on the
distance to anything outside its block exceeds its k-th best rounded distance,
so the answer is exact; only points left unsettled move to the next, coarser
size. The coarsest size covers the whole globe, so every point ends settled.
The distinct points and sites are written once up front and each round's
small result is written to the shared checkpoint folder, which keeps every
round from re-deriving its inputs, cuts the lineage between rounds and lets
the loop stop as soon as no point is left.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, haversine_m, parse_point
from larder.functions.text import title_key, upper_key
from larder.sources.sinks import materialize

# Cell edge lengths in degrees for successive search rounds; each divides both
# 180 and 360, so cells tile the globe exactly and wrap cleanly at 180 degrees.
CELL_SCHEDULE = (5.0, 20.0, 180.0)


def distinct_gazetteer(cities: DataFrame) -> DataFrame:
    """Gazetteer rows distinct on (upper city, upper state, location), keyed by trimmed values.

    Space variants of one place and a place's second location stay separate
    rows, so each of them matches.
    """
    d = cities.select(F.upper("city_name").alias("_c"), F.upper("state_abbr").alias("_s"), "geo_location").distinct()
    lon, lat = parse_point(F.col("geo_location"))
    return d.select(F.trim("_c").alias("city"), F.trim("_s").alias("state"), "geo_location",
                    lon.alias("lon"), lat.alias("lat"))


def gazetteer_keys(cities: DataFrame) -> DataFrame:
    """Distinct trimmed, upper-cased (city, state) keys of the gazetteer."""
    return cities.select(upper_key(F.col("city_name")).alias("city"),
                         upper_key(F.col("state_abbr")).alias("state")).distinct()


def gazetteer_places(cities: DataFrame) -> DataFrame:
    """One row per distinct (trimmed upper city, trimmed upper state, location) with validity."""
    g = cities.groupBy(upper_key(F.col("city_name")).alias("city"), upper_key(F.col("state_abbr")).alias("state"),
                       "geo_location").agg(F.count(F.lit(1)).alias("raw_rows"))
    lon, lat = parse_point(F.col("geo_location"))
    g = g.withColumns({"lon": lon, "lat": lat})
    return g.select("city", "state", "geo_location", "lon", "lat",
                    F.col("lon").isNotNull().alias("valid"), "raw_rows")


def valid_places(cities: DataFrame) -> DataFrame:
    """Valid gazetteer places, distinct on (city, state, lon, lat)."""
    return gazetteer_places(cities).where("valid").select("city", "state", "lon", "lat").distinct()


def match_places(df: DataFrame, gazetteer: DataFrame, city: str, state: str, how: str = "inner") -> DataFrame:
    """Join rows to gazetteer rows on upper-cased, trimmed city and state.

    ``gazetteer`` must carry ``city`` and ``state`` already normalised the same
    way (as :func:`distinct_gazetteer` produces). A NULL key never matches.
    """
    keyed = df.withColumns({"_mc": upper_key(F.col(city)), "_ms": upper_key(F.col(state))})
    g = gazetteer.withColumnsRenamed({"city": "_gc", "state": "_gs"})
    joined = keyed.join(g, (keyed._mc == g._gc) & (keyed._ms == g._gs), how)
    return joined.drop("_mc", "_ms").withColumnsRenamed({"_gc": "city", "_gs": "state"})


def title_keyed_gazetteer(cities: DataFrame) -> DataFrame:
    """Gazetteer rows (not made distinct) keyed by title-cased city and upper-cased state."""
    lon, lat = parse_point(F.col("geo_location"))
    return cities.select(title_key(F.col("city_name")).alias("city"), upper_key(F.col("state_abbr")).alias("state"),
                         "geo_location", lon.alias("lon"), lat.alias("lat"))


# Target regions: (title-cased cities, upper-cased state or None for any state).
TARGET_REGIONS = (
    (("Concord", "Georgetown", "Ashland"), "KY"),
    (("Oakland", "Pleasant Hill"), "CA"),
    (("Arlington",), "TX"),
    (("Brownsville",), None),
)


def region_condition(city: Column, state: Column, rules=TARGET_REGIONS) -> Column:
    """One OR-ed predicate, so a row meeting several rules is kept once."""
    cond = F.lit(False)
    for cities, st in rules:
        term = city.isin(*cities)
        if st is not None:
            term = term & (state == st)
        cond = cond | term
    return F.coalesce(cond, F.lit(False))


def filter_regions(addresses: DataFrame, rules=TARGET_REGIONS) -> DataFrame:
    keyed = addresses.select("address_id", "customer_id", title_key(F.col("customer_city")).alias("city"),
                             upper_key(F.col("customer_state")).alias("state"))
    return keyed.where(region_condition(F.col("city"), F.col("state"), rules))


def anchor_pairs(gazetteer: DataFrame, anchors: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per combination of gazetteer rows keyed by each named anchor.

    ``anchors`` lists (output prefix, city, state). A missing anchor leaves no
    row at all, a repeated one multiplies the rows.
    """
    out = None
    for prefix, city, state in anchors:
        a = gazetteer.where((F.col("city") == city) & (F.col("state") == state)).select(
            F.col("lon").alias(f"{prefix}_lon"), F.col("lat").alias(f"{prefix}_lat"))
        out = a if out is None else out.join(a, how="inner")
    return out


def cell_index(v: Column, offset: float, size: float) -> Column:
    """Cell index of a coordinate; the top edge (latitude 90) stays in the last cell."""
    n = round(2 * offset / size)
    c = F.floor((v + F.lit(offset)) / F.lit(size)).cast("long")
    return F.least(c, F.lit(n - 1).cast("long")) if offset == 90.0 else F.pmod(c, F.lit(n).cast("long"))


def _block_bound_m(lon: Column, lat: Column, size: float) -> Column:
    """Lower bound in metres on the distance from a point to anything outside its 3 x 3 cell block."""
    n_lon = round(360 / size)
    i, j = cell_index(lat, 90.0, size), cell_index(lon, 180.0, size)
    lat_lo = (i - 1) * size - 90.0
    lat_hi = (i + 2) * size - 90.0
    inf = F.lit(float("inf"))
    d_lo = F.when(lat_lo > -90.0, lat - lat_lo).otherwise(inf)
    d_hi = F.when(lat_hi < 90.0, lat_hi - lat).otherwise(inf)
    bound = F.radians(F.least(d_lo, d_hi))
    if n_lon > 3:
        lon_lo = (j - 1) * size - 180.0
        lon_hi = (j + 2) * size - 180.0
        d_lon = F.least(lon - lon_lo, lon_hi - lon, F.lit(90.0))
        lon_bound = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(d_lon)))
        bound = F.least(bound, lon_bound)
    return bound * F.lit(EARTH_RADIUS_M)


def _block_cells(lon: Column, lat: Column, size: float) -> Column:
    """Array of (ci, cj) structs of the 3 x 3 block around the point's cell, longitude wrapped."""
    n_lat, n_lon = round(180 / size), round(360 / size)
    i, j = cell_index(lat, 90.0, size), cell_index(lon, 180.0, size)
    di = F.filter(F.sequence(i - 1, i + 1), lambda x: (x >= 0) & (x < n_lat))
    if n_lon > 3:
        dj = F.transform(F.sequence(j - 1, j + 1), lambda x: F.pmod(x, F.lit(n_lon)))
    else:
        dj = F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))
    return F.flatten(F.transform(di, lambda a: F.transform(dj, lambda b: F.struct(a.alias("ci"), b.alias("cj")))))


def nearest_sites(points: DataFrame, sites: DataFrame, point_key: Sequence[str], site_key: Sequence[str],
                  k: int, ties: bool, to_score: Callable[[Column], Column],
                  score_limit_m: Callable[[Column], Column], item_key: Sequence[str] | None = None,
                  schedule: Sequence[float] = CELL_SCHEDULE, inputs_written: bool = False) -> DataFrame:
    """Exact k-nearest sites of every point by a rounded distance score.

    ``points`` has ``point_key`` columns plus valid ``lon``/``lat``; ``sites``
    has ``site_key`` columns plus valid ``site_lon``/``site_lat``. ``to_score``
    maps metres to the rounded score that is ranked; ``score_limit_m`` maps a
    score to the distance in metres at and beyond which every score is larger.

    ``item_key`` (default: ``site_key``) names what is ranked: an item with
    several sites takes its least score. With ``ties`` the result keeps every
    item ranked ``<= k`` by ``rank`` on the score; otherwise items are numbered
    by (score, item_key) with ``row_number``. Returns point keys, item keys,
    ``metres``, ``score`` and ``rank``. ``inputs_written`` says both inputs are
    already materialised tables, so they are not written again.
    """
    item_key = list(item_key or site_key)
    pk = list(point_key)
    done = []
    remaining = points.select(*pk, "lon", "lat")
    if not inputs_written:
        remaining, sites = materialize(remaining), materialize(sites)
    for r, size in enumerate(schedule):
        last = r == len(schedule) - 1
        s = sites.withColumns({"ci": cell_index(F.col("site_lat"), 90.0, size),
                               "cj": cell_index(F.col("site_lon"), 180.0, size)})
        p = remaining.select(*pk, "lon", "lat", F.explode(_block_cells(F.col("lon"), F.col("lat"), size)).alias("_b"))
        p = p.select(*pk, "lon", "lat", F.col("_b.ci").alias("ci"), F.col("_b.cj").alias("cj"))
        cand = p.join(s, ["ci", "cj"]).withColumn(
            "metres", haversine_m(F.col("lon"), F.col("lat"), F.col("site_lon"), F.col("site_lat")))
        per_item = cand.groupBy(*pk, "lon", "lat", *item_key).agg(F.min("metres").alias("metres"))
        per_item = per_item.withColumn("score", to_score(F.col("metres")))
        order = [F.col("score").asc()] + ([] if ties else [F.col(c).asc() for c in item_key])
        w = Window.partitionBy(*pk).orderBy(*order)
        ranked = per_item.withColumn("rank", (F.rank() if ties else F.row_number()).over(w))
        wp = Window.partitionBy(*pk)
        ranked = ranked.withColumns({
            "_kth": F.max(F.when(F.col("rank") <= k, F.col("score"))).over(wp),
            "_found": F.count(F.lit(1)).over(wp),
        })
        if last:
            ok = F.lit(True)
        else:
            bound = _block_bound_m(F.col("lon"), F.col("lat"), size)
            ok = (F.col("_found") >= k) & (bound >= score_limit_m(F.col("_kth")) + F.lit(1.0))
        settled = ranked.withColumn("_ok", ok).where(F.col("rank") <= k).select(
            *pk, *item_key, "metres", "score", "rank", "_ok")
        settled = materialize(settled)
        done.append(settled.where("_ok").drop("_ok"))
        if last:
            break
        remaining = remaining.join(settled.where("_ok").select(*pk).distinct(), pk, "left_anti")
        if remaining.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """The point as a 3-D unit vector (x towards lon 0, z towards the north pole)."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def some_pair_at_least(points: DataFrame, sites: DataFrame, limit_m: float) -> bool:
    """Whether any (point, site) pair is at least ``limit_m`` metres apart, without pairing them.

    First a bound: if every location lies in a spherical cap of angular radius
    t around the mean direction, no pair is farther than 2t. Only when that
    bound is not enough, the exact test runs: the farthest site from p is the
    nearest site to p's antipode, at pi R minus that distance, found with the
    same grid search as :func:`nearest_sites`. Inputs have ``lon``/``lat``
    (points) and ``site_lon``/``site_lat`` (sites), valid or NULL.
    """
    both = points.select("lon", "lat", F.lit(True).alias("_p")).unionByName(
        sites.select(F.col("site_lon").alias("lon"), F.col("site_lat").alias("lat"), F.lit(False).alias("_p"))
    ).where(F.col("lon").isNotNull())
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    cx, cy, cz, n_points, n_sites = both.agg(
        F.avg(x), F.avg(y), F.avg(z), F.count(F.when(F.col("_p"), 1)), F.count(F.when(~F.col("_p"), 1))).first()
    if not n_points or not n_sites:
        return False
    norm = (cx * cx + cy * cy + cz * cz) ** 0.5
    if norm > 1e-9:
        dot = (x * cx + y * cy + z * cz) / norm
        theta = both.agg(F.max(F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot))))).first()[0]
        if 2 * theta * EARTH_RADIUS_M < limit_m:
            return False
    anti = points.where(F.col("lon").isNotNull()).select(
        F.when(F.col("lon") > 0, F.col("lon") - 180.0).otherwise(F.col("lon") + 180.0).alias("lon"),
        (-F.col("lat")).alias("lat")).distinct().withColumns({"_plon": F.col("lon"), "_plat": F.col("lat")})
    s = sites.where(F.col("site_lon").isNotNull()).select("site_lon", "site_lat").distinct()
    near = nearest_sites(anti, s, ["_plon", "_plat"], ["site_lon", "site_lat"], 1, True,
                         lambda m: m, lambda score: score)
    least = near.agg(F.min("metres")).first()[0]
    return least is not None and math.pi * EARTH_RADIUS_M - least >= limit_m
