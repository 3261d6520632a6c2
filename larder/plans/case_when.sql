-- Survey rows labelled by their flag.
select customer_id, tag_id, case when is_active then 'active' when not is_active then 'inactive' end as state from customer_survey
