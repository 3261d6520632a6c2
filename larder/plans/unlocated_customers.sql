-- Customers with no address or no address matching a gazetteer place.
with keys as (select distinct trim(upper(city_name)) as city, trim(upper(state_abbr)) as state from us_cities)
, a as (select a.customer_id, count(*) as address_count, count(k.city) as hits from customer_address a
        left join keys k on trim(upper(a.customer_city)) = k.city and trim(upper(a.customer_state)) = k.state
        group by a.customer_id)
select c.customer_id, case when coalesce(a.address_count, 0) = 0 then 'no_address' else 'no_match' end as reason,
       coalesce(a.address_count, 0) as address_count
from customer_data c left join a on a.customer_id = c.customer_id where coalesce(a.hits, 0) = 0
