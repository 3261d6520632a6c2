-- The whole orders table.
select * from orders
