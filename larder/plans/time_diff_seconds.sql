-- Seconds crossed from the start of each event's day to the event.
select event_id, date_diff('second', cast(cast(event_timestamp as date) as timestamp), event_timestamp) as seconds from website_activity
