-- Orders with a priority in a list.
select o_orderkey, o_orderpriority from orders where o_orderpriority in ('1-URGENT', '2-HIGH')
