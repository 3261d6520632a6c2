-- Top-level payload keys per normalised event name.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, o as (select event_details as j from website_activity
        where json_valid(event_details) and json_type(event_details) = 'OBJECT')
, k as (select lower(trim(json_extract_string(j, '$.event'))) as event, unnest(json_keys(j)) as key, j from o)
select event, key, count(*) as rows,
       count(case when json_type(j, '$."' || key || '"') = 'VARCHAR' then 1 end) as string_values
from k group by 1, 2
