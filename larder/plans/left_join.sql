-- Customers with their addresses, if any.
select c.customer_id, a.address_id, a.customer_city from customer_data c left join customer_address a on a.customer_id = c.customer_id
