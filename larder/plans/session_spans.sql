-- Start, end, crossed seconds and rows of every session id.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
select session_id, min(event_timestamp) as start_time, max(event_timestamp) as end_time,
       date_diff('second', min(event_timestamp), max(event_timestamp)) as length_seconds, count(*) as events
from ev group by session_id
