-- Addresses of known customers matched to distinct gazetteer rows, with parsed points.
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
)
select customer_id, address_id, city, state, geo_location, lon, lat from cust
