-- Suppliers joined to raw gazetteer rows on trimmed, upper-cased keys.
select s.supplier_id, g.city_name, g.state_abbr, g.geo_location from supplier_info s join us_cities g
on trim(upper(s.supplier_city)) = trim(upper(g.city_name)) and trim(upper(s.supplier_state)) = trim(upper(g.state_abbr))
