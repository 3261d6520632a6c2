-- Selected and renamed customer columns.
select customer_id as id, last_name as surname, email from customer_data
