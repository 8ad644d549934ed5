WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd, file_path, modified_at FROM feed_files), lr AS (
  SELECT p.file_id, p.line_no, f.company_cd, 'NEW_USED_KBN' AS attr_cd, nullif(regexp_replace(p.new_used_kbn, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS sid, CAST(NULL AS VARCHAR) AS slb, p.new_used_kbn AS raw_id FROM product_feed p LEFT JOIN f USING (file_id)
UNION ALL
  SELECT p.file_id, p.line_no, f.company_cd, 'GENDER' AS attr_cd, nullif(regexp_replace(p.gender_1, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS sid, nullif(regexp_replace(p.gender_2, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS slb, p.gender_1 AS raw_id FROM product_feed p LEFT JOIN f USING (file_id)
UNION ALL
  SELECT p.file_id, p.line_no, f.company_cd, 'PURCHASE_RANK' AS attr_cd, nullif(regexp_replace(p.purchase_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS sid, nullif(regexp_replace(p.purchase_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS slb, p.purchase_rank AS raw_id FROM product_feed p LEFT JOIN f USING (file_id)
UNION ALL
  SELECT p.file_id, p.line_no, f.company_cd, 'SALES_RANK' AS attr_cd, nullif(regexp_replace(p.sales_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS sid, nullif(regexp_replace(p.sales_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS slb, p.sales_rank AS raw_id FROM product_feed p LEFT JOIN f USING (file_id)
),
lm AS (
  SELECT r.file_id, r.line_no, r.attr_cd, r.raw_id, min(x.map_id) AS map_id
  FROM lr r LEFT JOIN attr_crosswalk x ON x.is_active AND x.group_company_cd = r.company_cd AND x.g_list_group_cd = r.attr_cd
   AND CASE upper(x.match_mode)
         WHEN 'ID' THEN r.sid = regexp_replace(x.source_attr_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
         WHEN 'NAME' THEN r.slb = regexp_replace(x.source_attr_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
         WHEN 'BOTH' THEN r.sid = regexp_replace(x.source_attr_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AND r.slb = regexp_replace(x.source_attr_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
         WHEN 'AUTO' THEN CASE WHEN r.sid IS NOT NULL THEN r.sid = regexp_replace(x.source_attr_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE r.slb = regexp_replace(x.source_attr_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END
         ELSE FALSE END
  WHERE r.sid IS NOT NULL OR r.slb IS NOT NULL
  GROUP BY ALL
),
ll AS (
  SELECT m.file_id, m.line_no, m.attr_cd, m.raw_id,
    CASE WHEN i.g_list_item_id IS NOT NULL THEN i.g_item_cd END AS g_item_cd,
    CASE WHEN i.g_list_item_id IS NOT NULL THEN i.g_item_label END AS g_item_label,
    CASE WHEN m.map_id IS NULL THEN 'NG' WHEN i.g_list_item_id IS NULL THEN 'WARN' ELSE 'OK' END AS grade
  FROM lm m LEFT JOIN attr_crosswalk x ON x.map_id = m.map_id
  LEFT JOIN list_items i ON i.g_list_item_id = x.g_list_item_id AND i.is_active
)
SELECT file_id, line_no, attr_cd, g_item_cd, g_item_label, grade, CASE WHEN grade <> 'OK' THEN 'LIST_GROUP_NOT_FOUND' END AS reason FROM ll
