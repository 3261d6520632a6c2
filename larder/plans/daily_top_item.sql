-- Most viewed recipe id per day.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, counts as (select day, recipe_id, count(recipe_id) as views from ev where event ilike 'view_recipe' group by 1, 2)
, r as (select *, row_number() over (partition by day order by views desc, recipe_id asc nulls last) as rn from counts)
select day, recipe_id, views from r where rn = 1
