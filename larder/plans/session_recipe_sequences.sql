-- Each viewed recipe's most frequent next different recipe within a session, ties kept.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, v as (select distinct event_id, session_id, event_timestamp, recipe_id from ev
        where event ilike 'view_recipe' and session_id is not null and event_timestamp is not null
          and recipe_id is not null)
, p as (select recipe_id, lead(recipe_id) over (partition by session_id order by event_timestamp, event_id)
               as next_recipe_id from v)
, c as (select recipe_id, next_recipe_id, count(*) as transitions from p
        where next_recipe_id is not null and next_recipe_id <> recipe_id group by 1, 2)
, r as (select *, max(transitions) over (partition by recipe_id) as top,
               sum(transitions) over (partition by recipe_id) as total from c)
select r.recipe_id, a.recipe_name, r.next_recipe_id, b.recipe_name as next_recipe_name, r.transitions,
       round(r.transitions / r.total, 6) as share
from r left join recipe a on a.recipe_id = try_cast(r.recipe_id as bigint)
       left join recipe b on b.recipe_id = try_cast(r.next_recipe_id as bigint)
where r.transitions = r.top
