-- Order dates as dates.
select o_orderkey, cast(o_orderdate as date) as order_date from orders
