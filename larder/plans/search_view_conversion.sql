-- Searches per day and text, and those followed by a recipe view in the session within 30 minutes.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity where session_id is not null and event_timestamp is not null
)
, s as (select distinct event_id, session_id, event_timestamp, day, trim(regexp_replace(lower(query), '\s+', ' ', 'g')) as query
        from ev where lower(event) = 'search')
, f as (select distinct s.event_id from s join ev v on v.session_id = s.session_id and v.event ilike 'view_recipe'
        and v.event_timestamp > s.event_timestamp and v.event_timestamp <= s.event_timestamp + interval 30 minute)
select day, query, count(*) as searches, count(f.event_id) as followed, count(f.event_id) / count(*) as followed_share
from s left join f on f.event_id = s.event_id where query is not null and query <> '' group by 1, 2
