SELECT group_company_cd, upper(regexp_replace(source_brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source_key, min(map_id) AS map_id, arg_min(g_brand_id, map_id) AS g_brand_id
FROM brand_crosswalk WHERE is_active GROUP BY ALL
