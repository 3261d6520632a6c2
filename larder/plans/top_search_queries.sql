-- Each day's ten most frequent normalised search texts.
with ev as (
  select event_id, session_id, event_timestamp, cast(event_timestamp as date) as day,
         case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
         case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
         case when json_valid(event_details) then json_extract_string(event_details, '$.query') end as query
  from website_activity
)
, q as (select day, trim(regexp_replace(lower(query), '\s+', ' ', 'g')) as query from ev
        where lower(event) = 'search' and day is not null)
, c as (select day, query, count(*) as searches from q where query is not null and query <> '' group by 1, 2)
, r as (select *, cast(row_number() over (partition by day order by searches desc, query) as integer) as rank from c)
select day, rank, query, searches from r where rank <= 10
