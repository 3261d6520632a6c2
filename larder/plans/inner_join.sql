-- Orders with their customer's segment.
select o.o_orderkey, c.c_custkey, c.c_mktsegment from orders o join customer c on o.o_custkey = c.c_custkey
