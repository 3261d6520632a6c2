-- Start of each event's day.
select event_id, cast(cast(event_timestamp as date) as timestamp) as day_start from website_activity
