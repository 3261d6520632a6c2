-- Customers matching an OR of two conditions.
select c_custkey, c_mktsegment, c_nationkey from customer where (c_mktsegment = 'AUTOMOBILE' and c_acctbal > 5000) or c_nationkey = 3
