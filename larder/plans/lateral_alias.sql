-- Line price, then price with tax built on it.
select l_orderkey, l_linenumber, cast(l_extendedprice as decimal(10,2)) as price,
       cast(cast(l_extendedprice as decimal(10,2)) * (1 + cast(l_tax as decimal(4,2))) as decimal(12,2)) as price_with_tax from lineitem
