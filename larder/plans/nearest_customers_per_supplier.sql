-- Ten closest located customers per located supplier, over all pairs.
with gaz as (
  select trim(c) as city, trim(s) as state, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from (select distinct upper(city_name) as c, upper(state_abbr) as s, geo_location from us_cities)))
), cust as (
  select c.customer_id, c.first_name, c.last_name, c.email, a.address_id, g.city, g.state, g.geo_location, g.lon, g.lat
  from customer_data c join customer_address a on a.customer_id = c.customer_id
  join gaz g on trim(upper(a.customer_city)) = g.city and trim(upper(a.customer_state)) = g.state
), sup as (
  select s.supplier_id, s.supplier_name, g.lon, g.lat from supplier_info s
  join gaz g on trim(upper(s.supplier_city)) = g.city and trim(upper(s.supplier_state)) = g.state
),
d as (select sup.supplier_id, cust.customer_id, min(round((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(sup.lat - cust.lat) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin(radians(sup.lon - cust.lon) / 2), 2) > 1 then 1 else pow(sin(radians(sup.lat - cust.lat) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin(radians(sup.lon - cust.lon) / 2), 2) end))) * 0.000621371, 2)) as dm
      from cust cross join sup where cust.lon is not null and sup.lon is not null group by 1, 2),
r as (select *, cast(row_number() over (partition by supplier_id order by dm, customer_id) as integer) as rank from d)
select supplier_id, rank, customer_id, cast(dm as decimal(8,2)) as distance_miles from r where rank <= 10
