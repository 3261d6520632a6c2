-- Sessions viewing each recipe, and those viewing it again on a later day.
with v as (
  select session_id, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id
  from website_activity
)
, d as (select recipe_id, session_id, min(day) as first_day, max(day) as last_day from v
        where event ilike 'view_recipe' and session_id is not null and day is not null and recipe_id is not null
        group by 1, 2)
select recipe_id, count(*) as sessions, count(*) filter (where last_day > first_day) as revisiting_sessions
from d group by 1
