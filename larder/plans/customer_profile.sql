-- One wide row per customer.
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
na as (select customer_id, count(*) as n from customer_address group by 1),
lp as (select customer_id, count(distinct (city, state)) as n from cust group by 1),
ap as (select customer_id, count(*) as n from customer_survey where is_active group by 1),
r as (select s.customer_id, t.tag_property, rank() over (partition by s.customer_id order by t.tag_property asc nulls last) as rk
      from customer_survey s left join recipe_tags t on t.tag_id = s.tag_id),
p1 as (select customer_id, max(case when rk = 1 then trim(tag_property) end) as pref_1 from r group by 1),
nd as (select customer_id, min(d) as d from near group by 1)
select c.customer_id, coalesce(na.n, 0) as address_count, coalesce(lp.n, 0) as located_places,
       coalesce(ap.n, 0) as active_prefs, p1.pref_1, cast(nd.d as decimal(6,2)) as nearest_distance_miles
from customer_data c left join na using (customer_id) left join lp using (customer_id) left join ap using (customer_id)
left join p1 using (customer_id) left join nd using (customer_id)
