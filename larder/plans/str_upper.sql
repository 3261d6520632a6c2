-- Upper-cased last names.
select customer_id, upper(last_name) as value from customer_data
