-- Mean order price per priority.
select o_orderpriority, round(avg(o_totalprice), 6) as avg_price from orders group by 1
