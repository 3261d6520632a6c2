-- Event ids delivered more than once, and whether copies agree.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
select event_id, count(*) as copies,
       count(distinct (session_id, event_timestamp, event_details)) = 1 as identical
from website_activity group by event_id having count(*) >= 2
