-- Recipes with a missing name, missing or empty list, or untidy tags.
with known as (select distinct trim(tag_property) as tag from recipe_tags where tag_property is not null)
, el as (select recipe_id, trim(unnest(tag_list)) as tag from recipe)
, unk as (select recipe_id, count(*) as n from el where tag is not null and tag not in (select tag from known)
          group by recipe_id)
, f as (select r.recipe_id, r.recipe_name is null as null_name, r.tag_list is null as null_list,
               coalesce(len(r.tag_list) = 0, false) as empty_list,
               cast(coalesce(len(list_filter(r.tag_list, lambda x: x is null)), 0) as integer) as null_elements,
               cast(coalesce(len(list_filter(r.tag_list, lambda x: x is not null and x <> trim(x))), 0) as integer) as padded_elements,
               cast(coalesce(len(list_filter(r.tag_list, lambda x: x is not null))
                    - len(list_distinct(list_transform(list_filter(r.tag_list, lambda x: x is not null), lambda x: trim(x)))), 0) as integer) as repeated_tags,
               cast(coalesce(u.n, 0) as integer) as unknown_tags
        from recipe r left join unk u on u.recipe_id = r.recipe_id)
select * from f where null_name or null_list or empty_list or null_elements > 0 or padded_elements > 0
   or repeated_tags > 0 or unknown_tags > 0
