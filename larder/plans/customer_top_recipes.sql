-- Five best-matching recipes per customer.
with a as (select distinct s.customer_id, trim(t.tag_property) as tag from customer_survey s
           join recipe_tags t on t.tag_id = s.tag_id
           where s.is_active and s.customer_id in (select customer_id from customer_data)
             and trim(t.tag_property) <> '')
, sets as (select distinct recipe_id, trim(x) as tag from (select recipe_id, unnest(tag_list) as x from recipe)
           where x is not null and trim(x) <> '')
, sc as (select a.customer_id, sets.recipe_id, cast(count(*) as integer) as score
         from a join sets on sets.tag = a.tag group by 1, 2)
, r as (select *, cast(row_number() over (partition by customer_id order by score desc, recipe_id) as integer) as rank
        from sc)
select customer_id, rank, recipe_id, score from r where rank <= 5
