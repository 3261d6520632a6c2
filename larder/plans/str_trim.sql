-- Emails trimmed of outer spaces.
select customer_id, trim(email) as value from customer_data
