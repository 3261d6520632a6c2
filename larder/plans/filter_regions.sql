-- Addresses in the fixed target regions.
with a as (select address_id, customer_id, trim(array_to_string(list_transform(string_split(lower(customer_city), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) as city, trim(upper(customer_state)) as state
           from customer_address)
select address_id, customer_id, city, state from a where (city in ('Concord', 'Georgetown', 'Ashland') and state = 'KY') or (city in ('Oakland', 'Pleasant Hill') and state = 'CA') or (city = 'Arlington' and state = 'TX') or city = 'Brownsville'
