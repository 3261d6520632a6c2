-- Customers and addresses per normalised state.
select nullif(trim(upper(a.customer_state)), '') as state, count(distinct a.customer_id) as customers, count(*) as addresses
from customer_address a where a.customer_id in (select customer_id from customer_data) group by 1
