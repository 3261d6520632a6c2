-- Events and distinct sessions per hour and normalised event name.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
select date_trunc('hour', event_timestamp) as hour, lower(trim(event)) as event,
       count(*) as events, count(distinct session_id) as sessions
from ev where event_timestamp is not null group by 1, 2
