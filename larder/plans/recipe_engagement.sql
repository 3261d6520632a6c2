-- Per referenced recipe id: views, adds, ratings, shares, sessions.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, g as (select recipe_id, count(case when event ilike 'view_recipe' then 1 end) as views,
               count(case when lower(trim(event)) = 'add_to_list' then 1 end) as adds,
               count(case when lower(trim(event)) = 'rate_recipe' then 1 end) as rates,
               count(case when lower(trim(event)) = 'share' then 1 end) as shares,
               count(distinct session_id) as sessions
        from ev where recipe_id is not null group by recipe_id)
select g.recipe_id, r.recipe_name, views, adds, rates, shares, sessions
from g left join recipe r on r.recipe_id = try_cast(g.recipe_id as bigint)
