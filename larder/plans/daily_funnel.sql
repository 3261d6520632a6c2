-- Per day: sessions, searched, viewed, searched before viewing.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, s as (select day, session_id,
               min(case when lower(event) = 'search' then event_timestamp end) as fs,
               max(case when event ilike 'view_recipe' then event_timestamp end) as lv
        from ev where day is not null and session_id is not null group by 1, 2)
select day, count(*) as sessions, count(fs) as searched, count(lv) as viewed,
       count(case when fs < lv then 1 end) as searched_then_viewed from s group by day
