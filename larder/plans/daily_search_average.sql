-- Row-weighted mean distinct searches of recipe-viewing sessions, by the literal event x view join.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, views as (select session_id from ev where event ilike 'view_recipe' and session_id is not null)
, c as (select session_id, count(distinct case when lower(event) = 'search' then event_id end) as c
        from ev where session_id is not null group by session_id)
select e.day, round(avg(c.c), 6) as avg_search_count
from ev e join views v on e.session_id = v.session_id join c on c.session_id = e.session_id
group by e.day
