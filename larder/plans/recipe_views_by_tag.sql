-- Daily recipe views per tag of the viewed recipes.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, sets as (select distinct recipe_id, trim(t) as tag from (select recipe_id, unnest(tag_list) as t from recipe)
           where t is not null and trim(t) <> '')
, v as (select e.day, r.recipe_id from ev e join recipe r on r.recipe_id = try_cast(e.recipe_id as bigint)
        where e.event ilike 'view_recipe' and e.day is not null)
select v.day, s.tag, count(*) as views, count(distinct v.recipe_id) as recipes
from v join sets s on s.recipe_id = v.recipe_id group by 1, 2
