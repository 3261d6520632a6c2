-- One-row summary of survey repeats, unknown keys and flags.
select count(*) as total_rows,
       count(*) - (select count(*) from (select distinct customer_id, tag_id from customer_survey)) as repeated_rows,
       count(case when tag_id not in (select tag_id from recipe_tags) then 1 end) as unknown_tag_rows,
       count(case when customer_id not in (select customer_id from customer_data) then 1 end) as unknown_customer_rows,
       count(case when is_active is null then 1 end) as null_flag_rows,
       (select count(*) from (select customer_id, tag_id from customer_survey group by 1, 2
                              having bool_or(is_active) and bool_or(not is_active))) as conflicting_pairs
from customer_survey
