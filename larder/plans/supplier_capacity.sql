-- Per supplier: nearest customers, those with active preferences, their preferences, and demand split over ties.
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
), near as (
  select * from (select cust.*, sup.supplier_id, sup.supplier_name,
                        round((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(sup.lat - cust.lat) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin(radians(sup.lon - cust.lon) / 2), 2) > 1 then 1 else pow(sin(radians(sup.lat - cust.lat) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin(radians(sup.lon - cust.lon) / 2), 2) end))) * 0.000621371, 2) as d,
                        rank() over (partition by cust.customer_id order by round((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(sup.lat - cust.lat) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin(radians(sup.lon - cust.lon) / 2), 2) > 1 then 1 else pow(sin(radians(sup.lat - cust.lat) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin(radians(sup.lon - cust.lon) / 2), 2) end))) * 0.000621371, 2) asc nulls last) as rk
                 from cust cross join sup) where rk = 1
),
per as (select distinct supplier_id, customer_id from near where d is not null)
, n as (select *, count(*) over (partition by customer_id) as ties from per)
, dem as (select customer_id, count(*) as k from customer_survey where is_active group by customer_id)
, agg as (select n.supplier_id, count(*) as customers, count(case when dem.k > 0 then 1 end) as active_customers,
                 cast(sum(dem.k) as bigint) as active_preferences, sum(coalesce(dem.k, 0) / n.ties) as load
          from n left join dem on dem.customer_id = n.customer_id group by n.supplier_id)
select s.supplier_id, s.supplier_name, coalesce(agg.customers, 0) as customers,
       coalesce(agg.active_customers, 0) as active_customers,
       coalesce(agg.active_preferences, 0) as active_preferences, round(coalesce(agg.load, 0), 6) as load
from supplier_info s left join agg on agg.supplier_id = s.supplier_id
