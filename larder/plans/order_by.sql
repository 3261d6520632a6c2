-- Customers by balance, highest first.
select c_custkey, c_acctbal from customer order by c_acctbal desc nulls last, c_custkey
