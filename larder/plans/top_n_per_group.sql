-- Each customer's three dearest orders, ties kept.
select o_custkey, o_orderkey, o_totalprice, rank from (select o_custkey, o_orderkey, o_totalprice,
  cast(rank() over (partition by o_custkey order by o_totalprice desc nulls last) as integer) as rank from orders)
where rank <= 3
