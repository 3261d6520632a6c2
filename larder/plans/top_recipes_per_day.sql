-- Each day's three most viewed recipes, ties kept.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, counts as (select day, recipe_id, count(*) as views from ev
             where event ilike 'view_recipe' and day is not null and recipe_id is not null group by 1, 2)
, r as (select *, cast(rank() over (partition by day order by views desc) as integer) as rank from counts)
select day, recipe_id, views, rank from r where rank <= 3
