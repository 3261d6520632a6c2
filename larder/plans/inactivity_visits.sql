-- Visits split at idle gaps over 30 minutes.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, d as (select distinct event_id, session_id, event_timestamp from website_activity
        where session_id is not null and event_timestamp is not null)
, g as (select *, case when event_timestamp - lag(event_timestamp) over w > interval 30 minute
                       or lag(event_timestamp) over w is null then 1 else 0 end as st
        from d window w as (partition by session_id order by event_timestamp, event_id))
, n as (select *, sum(st) over (partition by session_id order by event_timestamp, event_id
                                rows between unbounded preceding and current row) as visit from g)
select session_id, cast(visit as integer) as visit_number, min(event_timestamp) as start_time,
       max(event_timestamp) as end_time, count(*) as events from n group by 1, 2
