-- First and last name joined by a space (NULL if either is).
select customer_id, first_name || ' ' || last_name as value from customer_data
