-- First three preferences and one recipe per eligible customer, by the literal fan-out.
with keys as (select distinct trim(upper(city_name)) as city, trim(upper(state_abbr)) as state from us_cities)
, elig as (select c.customer_id, c.email, c.first_name from customer_data c
           join customer_address a on a.customer_id = c.customer_id
           join keys k on trim(upper(a.customer_city)) = k.city and trim(upper(a.customer_state)) = k.state)
, ct as (select e.*, t.tag_property from elig e join customer_survey s on s.customer_id = e.customer_id
         left join recipe_tags t on t.tag_id = s.tag_id)
, r as (select *, rank() over (partition by customer_id order by tag_property asc nulls last) as rk from ct)
, p as (select customer_id, any_value(email) as email, any_value(first_name) as first_name,
               max(case when rk = 1 then trim(tag_property) end) as pref_1,
               max(case when rk = 2 then trim(tag_property) end) as pref_2,
               max(case when rk = 3 then trim(tag_property) end) as pref_3 from r group by customer_id)
, pooled as (select recipe_name, trim(t) as tag from (select recipe_name, unnest(tag_list) as t from recipe)
             where t is not null and recipe_name is not null)
, first as (select tag, min(recipe_name) as recipe_name from pooled group by tag)
select p.customer_id, p.email, p.first_name, p.pref_1, p.pref_2, p.pref_3, first.recipe_name
from p left join first on first.tag = p.pref_1 order by p.email nulls last
