-- Recipes carrying at least one active tag, per customer.
with a as (select distinct s.customer_id, trim(t.tag_property) as tag from customer_survey s
           join recipe_tags t on t.tag_id = s.tag_id
           where s.is_active and s.customer_id in (select customer_id from customer_data)
             and trim(t.tag_property) <> '')
, sets as (select distinct recipe_id, trim(x) as tag from (select recipe_id, unnest(tag_list) as x from recipe)
           where x is not null and trim(x) <> '')
select a.customer_id, count(distinct a.tag) as active_tags, count(distinct sets.recipe_id) as matching_recipes
from a left join sets on sets.tag = a.tag group by a.customer_id
