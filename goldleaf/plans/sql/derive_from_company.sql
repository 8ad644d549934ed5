WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd, file_path, modified_at FROM feed_files)
SELECT p.file_id, p.line_no, i.g_item_cd AS currency_cd, CASE WHEN i.g_item_cd IS NULL THEN 'NG' ELSE 'OK' END AS grade
FROM product_feed p LEFT JOIN f USING (file_id)
LEFT JOIN companies c ON c.is_active AND c.group_company_cd = f.company_cd
LEFT JOIN list_items i ON i.is_active AND i.g_list_group_cd = 'CURRENCY' AND i.g_item_cd = upper(regexp_replace(c.default_currency_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
