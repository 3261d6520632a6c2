-- Per day: sessions, mean session length, weighted search mean, top recipe.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, days as (select distinct day from ev)
, sc as (select day, count(distinct session_id) as session_count from ev group by day)
, spans as (select session_id, min(event_timestamp) s, max(event_timestamp) e from ev group by session_id)
, dur as (select cast(s as date) as day, round(avg(date_diff('second', s, e)), 6) as d from spans group by 1)
, views as (select session_id from ev where event ilike 'view_recipe' and session_id is not null)
, c as (select session_id, count(distinct case when lower(event) = 'search' then event_id end) as c
        from ev where session_id is not null group by session_id)
, sa as (select e.day, round(avg(c.c), 6) as a from ev e join views v on e.session_id = v.session_id
         join c on c.session_id = e.session_id group by e.day)
, counts as (select day, recipe_id, count(recipe_id) as views from ev where event ilike 'view_recipe' group by 1, 2)
, top as (select day, recipe_id from (select *, row_number() over (partition by day
          order by views desc, recipe_id asc nulls last) as rn from counts) where rn = 1)
select days.day, sc.session_count, dur.d as avg_session_duration, sa.a as avg_search_count, top.recipe_id
from days left join sc on sc.day = days.day
left join dur on dur.day = days.day
left join sa on sa.day = days.day
left join top on top.day = days.day
order by days.day nulls first
