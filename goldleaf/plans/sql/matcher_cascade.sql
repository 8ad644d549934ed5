WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd, file_path, modified_at FROM feed_files),
steps AS (SELECT policy_id, matcher_kind, row_number() OVER (ORDER BY step_no = 0, step_no, policy_id) AS s
          FROM cleanse_policies WHERE is_active AND attr_cd = 'BRAND' AND matcher_kind IN ('ID_EXACT', 'LABEL_EXACT')),
bx AS (SELECT x.* FROM brand_crosswalk x JOIN brand_dim d ON d.g_brand_id = x.g_brand_id AND d.is_active WHERE x.is_active),
r AS (SELECT p.file_id, p.line_no, f.company_cd, nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS bi, nullif(regexp_replace(p.brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS bn
      FROM product_feed p LEFT JOIN f USING (file_id) WHERE nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL OR nullif(regexp_replace(p.brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL),
hits AS (
  SELECT r.file_id, r.line_no, s.s, s.policy_id, arg_min(x.g_brand_id, x.map_id) AS g_brand_id
  FROM r JOIN steps s ON true
  JOIN bx x ON x.group_company_cd = r.company_cd AND
     ((s.matcher_kind = 'ID_EXACT' AND x.source_brand_id = r.bi) OR (s.matcher_kind = 'LABEL_EXACT' AND x.source_brand_nm = r.bn))
  GROUP BY ALL
),
best AS (SELECT file_id, line_no, arg_min(g_brand_id, s) AS g_brand_id, arg_min(policy_id, s) AS policy_id FROM hits GROUP BY ALL)
SELECT r.file_id, r.line_no, best.g_brand_id, best.policy_id FROM r LEFT JOIN best USING (file_id, line_no)
