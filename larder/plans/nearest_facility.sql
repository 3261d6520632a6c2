-- Nearest supplier location(s) of every valid located address point, over all pairs.
with gaz as (
  select trim(c) as city, trim(s) as state, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from (select distinct upper(city_name) as c, upper(state_abbr) as s, geo_location from us_cities)))
),
pts as (select distinct g.lon, g.lat from customer_address a join gaz g
        on trim(upper(a.customer_city)) = g.city and trim(upper(a.customer_state)) = g.state where g.lon is not null),
sl as (select distinct s.supplier_id, g.lon, g.lat from supplier_info s join gaz g
       on trim(upper(s.supplier_city)) = g.city and trim(upper(s.supplier_state)) = g.state where g.lon is not null),
d as (select pts.lon, pts.lat, sl.supplier_id, min(round((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(sl.lat - pts.lat) / 2), 2) + cos(radians(pts.lat)) * cos(radians(sl.lat)) * pow(sin(radians(sl.lon - pts.lon) / 2), 2) > 1 then 1 else pow(sin(radians(sl.lat - pts.lat) / 2), 2) + cos(radians(pts.lat)) * cos(radians(sl.lat)) * pow(sin(radians(sl.lon - pts.lon) / 2), 2) end))) * 0.000621371, 2)) as dm
      from pts cross join sl group by 1, 2, 3),
r as (select *, rank() over (partition by lon, lat order by dm) as rk from d)
select lon, lat, supplier_id, cast(dm as decimal(8,2)) as distance_miles from r where rk = 1
