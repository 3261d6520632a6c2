-- Suppliers whose city and state match no gazetteer place.
with keys as (select distinct trim(upper(city_name)) as city, trim(upper(state_abbr)) as state from us_cities)
select * from supplier_info s where not exists (select 1 from keys k
  where k.city = trim(upper(s.supplier_city)) and k.state = trim(upper(s.supplier_state)))
