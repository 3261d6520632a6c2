-- Mean session length per start day.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, spans as (select session_id, min(event_timestamp) s, max(event_timestamp) e from ev group by session_id)
select cast(s as date) as day, round(avg(date_diff('second', s, e)), 6) as avg_session_duration
from spans group by 1
