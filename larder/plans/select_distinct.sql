-- Distinct normalised address places.
select distinct trim(upper(customer_city)) as city, trim(upper(customer_state)) as state from customer_address
