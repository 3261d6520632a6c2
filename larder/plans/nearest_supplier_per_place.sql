-- Nearest supplier(s) of every valid place over all place x supplier-location pairs.
with places as (
  select distinct city, state, lon, lat from (
  select city, state, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from (select trim(upper(city_name)) as city, trim(upper(state_abbr)) as state, geo_location from us_cities)))) where lon is not null
),
sl as (select distinct s.supplier_id, p.lon, p.lat from supplier_info s
       join places p on p.city = trim(upper(s.supplier_city)) and p.state = trim(upper(s.supplier_state))),
d as (select p.city, p.state, p.lon, p.lat, sl.supplier_id, min(round((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(sl.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(sl.lat)) * pow(sin(radians(sl.lon - p.lon) / 2), 2) > 1 then 1 else pow(sin(radians(sl.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(sl.lat)) * pow(sin(radians(sl.lon - p.lon) / 2), 2) end))) * 0.000621371, 2)) as dm
      from places p cross join sl group by 1, 2, 3, 4, 5),
r as (select *, rank() over (partition by city, state, lon, lat order by dm) as rk from d)
select city, state, lon, lat, supplier_id, cast(dm as decimal(8,2)) as distance_miles from r where rk = 1
