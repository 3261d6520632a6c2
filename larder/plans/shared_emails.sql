-- Email addresses held by two or more customer ids, ignoring case and outer spaces.
select lower(trim(email)) as email_key, count(distinct customer_id) as customers,
       list(distinct customer_id order by customer_id) as customer_ids
from customer_data where email is not null and trim(email) <> ''
group by 1 having count(distinct customer_id) >= 2
