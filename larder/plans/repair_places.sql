-- A correction for every address and supplier that matches no gazetteer place.
with gazetteer as (
  select distinct trim(upper(city_name)) as city, trim(upper(state_abbr)) as state from us_cities
), given as (
  select 'customer_address' as source, address_id as row_id, customer_city as given_city, customer_state as given_state from customer_address
  union all select 'supplier_info', supplier_id, supplier_city, supplier_state from supplier_info
), lost as (
  select *, trim(regexp_replace(upper(given_city), '\s+', ' ', 'g')) as c, trim(regexp_replace(upper(given_state), '\s+', ' ', 'g')) as s
  from given where not exists (select 1 from gazetteer g where g.city = trim(upper(given_city)) and g.state = trim(upper(given_state)))
), places as (
  select distinct trim(regexp_replace(upper(city_name), '\s+', ' ', 'g')) as city, trim(regexp_replace(upper(state_abbr), '\s+', ' ', 'g')) as state
  from us_cities where trim(regexp_replace(city_name, '\s+', ' ', 'g')) != '' and trim(regexp_replace(state_abbr, '\s+', ' ', 'g')) != ''
), steps as (
  select k.c, k.s, case when p.city = k.c and p.state = k.s then 1 when p.state = k.s then 2 else 3 end as step, p.city, p.state
  from (select distinct c, s from lost where c != '') k join places p
    on p.city = k.c or (p.state = k.s and levenshtein(p.city, k.c) = 1)
), best as (
  select c, s, count(*) as candidates, min(city) as city, min(state) as state
  from (select *, min(step) over (partition by c, s) as first from steps) where step = first group by c, s
)
select source, row_id, given_city, given_state,
       case when candidates = 1 then 'corrected' when candidates > 1 then 'ambiguous' else 'unknown' end as status,
       case when candidates = 1 then b.city end as city, case when candidates = 1 then b.state end as state
from lost l left join best b on b.c = l.c and b.s is not distinct from l.s
