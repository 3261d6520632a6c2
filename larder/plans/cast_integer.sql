-- Line quantities rounded to whole numbers.
select l_orderkey, l_linenumber, cast(round(l_quantity) as bigint) as qty from lineitem
