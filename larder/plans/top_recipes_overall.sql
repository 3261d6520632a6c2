-- The 100 most viewed recipe ids with names.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, v as (select recipe_id, count(*) as views from ev where event ilike 'view_recipe' and recipe_id is not null
        group by recipe_id order by views desc, recipe_id limit 100)
select v.recipe_id, v.views, r.recipe_name from v left join recipe r on r.recipe_id = try_cast(v.recipe_id as bigint)
