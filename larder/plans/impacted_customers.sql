-- Target-city customers with active preferences and whole-mile hub distances.
with tgaz as (
  select trim(array_to_string(list_transform(string_split(lower(city_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) as city, trim(upper(state_abbr)) as state, geo_location, case when ok then lon end as lon, case when ok then lat end as lat
  from (select *, coalesce(lon between -180 and 180 and lat between -90 and 90, false) as ok
        from (select *, try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1), '') as double) as lon,
                        try_cast(nullif(regexp_extract(geo_location, '^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2), '') as double) as lat
              from us_cities))
),
a as (select address_id, customer_id, trim(array_to_string(list_transform(string_split(lower(customer_city), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) as city, trim(upper(customer_state)) as state
      from customer_address),
t as (select * from a where (city in ('Concord', 'Georgetown', 'Ashland') and state = 'KY') or (city in ('Oakland', 'Pleasant Hill') and state = 'CA') or (city = 'Arlington' and state = 'TX') or city = 'Brownsville'),
cnt as (select customer_id, count(*) as n from customer_survey where is_active group by customer_id),
ch as (select lon, lat from tgaz where city = 'Chicago' and state = 'IL'),
ga as (select lon, lat from tgaz where city = 'Gary' and state = 'IN')
select c.first_name || ' ' || c.last_name as customer_name, t.city as customer_city, t.state as customer_state,
       cnt.n as food_pref_count, cast(round((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(ch.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ch.lat)) * pow(sin(radians(ch.lon - g.lon) / 2), 2) > 1 then 1 else pow(sin(radians(ch.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ch.lat)) * pow(sin(radians(ch.lon - g.lon) / 2), 2) end))) / 1609) as bigint) as chicago_distance_miles,
       cast(round((2 * 6371008.8 * asin(sqrt(case when pow(sin(radians(ga.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ga.lat)) * pow(sin(radians(ga.lon - g.lon) / 2), 2) > 1 then 1 else pow(sin(radians(ga.lat - g.lat) / 2), 2) + cos(radians(g.lat)) * cos(radians(ga.lat)) * pow(sin(radians(ga.lon - g.lon) / 2), 2) end))) / 1609) as bigint) as gary_distance_miles
from t join customer_data c on c.customer_id = t.customer_id join cnt on cnt.customer_id = t.customer_id
join tgaz g on g.city = t.city and g.state = t.state cross join ch cross join ga
