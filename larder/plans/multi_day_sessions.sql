-- Sessions running past midnight per start day.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, spans as (select session_id, min(event_timestamp) s, max(event_timestamp) e from ev
            where session_id is not null group by session_id having min(event_timestamp) is not null)
, d as (select cast(s as date) as start_day, date_diff('day', cast(s as date), cast(e as date)) + 1 as days from spans)
select start_day, count(*) as crossing_sessions, cast(max(days) as integer) as max_days
from d where days > 1 group by start_day
