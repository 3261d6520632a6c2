-- Line prices as decimal(10,2).
select l_orderkey, l_linenumber, cast(l_extendedprice as decimal(10,2)) as price from lineitem
