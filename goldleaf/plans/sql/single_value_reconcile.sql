WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd, file_path, modified_at FROM feed_files),
s AS (SELECT p.file_id, p.line_no, f.company_cd, list_filter(list_transform(string_split(p.material, '/'), lambda x: nullif(regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')), lambda x: x IS NOT NULL) AS parts
  FROM product_feed p LEFT JOIN f USING (file_id) WHERE p.material IS NOT NULL),
v AS (SELECT file_id, line_no, company_cd, generate_subscripts(parts, 1) AS attr_seq, unnest(parts) AS value FROM s),
x AS (SELECT group_company_cd, source_attr_nm, arg_min(g_list_item_id, map_id) AS item FROM attr_crosswalk WHERE is_active AND g_list_group_cd = 'MATERIAL' GROUP BY ALL),
g AS (
  SELECT v.file_id, v.line_no, CAST(v.attr_seq AS INTEGER) AS attr_seq,
    CASE WHEN x.item IS NULL AND x.source_attr_nm IS NULL THEN 'NG' WHEN i.g_list_item_id IS NULL THEN 'WARN' ELSE 'OK' END AS grade
  FROM v LEFT JOIN x ON x.group_company_cd = v.company_cd AND x.source_attr_nm = v.value
  LEFT JOIN list_items i ON i.g_list_item_id = x.item AND i.is_active
),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY CASE grade WHEN 'OK' THEN 0 WHEN 'WARN' THEN 1 ELSE 2 END, attr_seq) AS rn FROM g)
SELECT file_id, line_no, attr_seq, rn = 1 AND grade <> 'NG' AS elected,
  CASE WHEN grade = 'NG' THEN 'NG' WHEN rn = 1 THEN grade ELSE 'WARN' END AS grade FROM r
