-- Title-cased, trimmed address cities.
select address_id, trim(array_to_string(list_transform(string_split(lower(customer_city), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) as value from customer_address
