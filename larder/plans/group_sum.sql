-- Total line price per return flag.
select l_returnflag, sum(cast(l_extendedprice as decimal(10,2))) as total from lineitem group by 1
