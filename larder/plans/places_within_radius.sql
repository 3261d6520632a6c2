-- Pairs of different valid places within 25 miles, over all pairs.
with places as (
  select distinct city, state, lon, lat from (
  select city, state, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from (select trim(upper(city_name)) as city, trim(upper(state_abbr)) as state, geo_location from us_cities)))) where lon is not null
)
select a.city as city_a, a.state as state_a, a.lon as lon_a, a.lat as lat_a,
       b.city as city_b, b.state as state_b, b.lon as lon_b, b.lat as lat_b,
       (2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) > 1 then 1 else pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) end))) * 0.000621371 as distance_miles
from places a join places b on (a.state, a.city, a.lon, a.lat) < (b.state, b.city, b.lon, b.lat)
where (2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) > 1 then 1 else pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) end))) * 0.000621371 <= 25
