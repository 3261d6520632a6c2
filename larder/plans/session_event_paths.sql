-- Ordered event names of every session, copies once.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, d as (select distinct event_id, session_id, event_timestamp, coalesce(lower(trim(event)), '?') as e
        from ev where session_id is not null and event_timestamp is not null)
, p as (select session_id, list(e order by event_timestamp, event_id) as events from d group by session_id)
select session_id, events, cast(len(events) as integer) as n_events, events[1] as first_event,
       events[len(events)] as last_event from p
