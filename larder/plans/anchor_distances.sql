-- Whole-mile hub distances from every matched gazetteer row, with its customers.
with tgaz as (
  select row_number() over () as row_id, trim(array_to_string(list_transform(string_split(lower(city_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) as city, trim(upper(state_abbr)) as state, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from us_cities))
),
a as (select customer_id, trim(array_to_string(list_transform(string_split(lower(customer_city), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) as city, trim(upper(customer_state)) as state from customer_address),
ch as (select lon, lat from tgaz where city = 'Chicago' and state = 'IL'),
ga as (select lon, lat from tgaz where city = 'Gary' and state = 'IN')
select g.city, g.state, g.geo_location, count(distinct a.customer_id) as customers,
       cast(round(any_value((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(ch.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ch.lat)) * pow(sin(radians(ch.lon - g.lon) / 2), 2) > 1 then 1 else pow(sin(radians(ch.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ch.lat)) * pow(sin(radians(ch.lon - g.lon) / 2), 2) end)))) / 1609) as bigint) as chicago_distance_miles,
       cast(round(any_value((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(ga.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ga.lat)) * pow(sin(radians(ga.lon - g.lon) / 2), 2) > 1 then 1 else pow(sin(radians(ga.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ga.lat)) * pow(sin(radians(ga.lon - g.lon) / 2), 2) end)))) / 1609) as bigint) as gary_distance_miles
from tgaz g join a on a.city = g.city and a.state = g.state cross join ch cross join ga
group by g.city, g.state, g.geo_location, g.lon, g.lat, ch.lon, ch.lat, ga.lon, ga.lat, g.row_id
