-- Customers with more orders than the mean per customer.
with per as (select o_custkey, count(*) as orders from orders group by o_custkey)
select o_custkey, orders from per where orders > (select avg(orders) from per)
