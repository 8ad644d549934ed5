WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd FROM feed_files WHERE upper(target_entity) = 'PRODUCT'),
bx AS (SELECT x.group_company_cd, x.source_brand_id, x.source_brand_nm, x.map_id, d.g_brand_id, d.g_brand_cd, d.g_brand_nm
       FROM brand_crosswalk x JOIN brand_dim d ON d.g_brand_id = x.g_brand_id AND d.is_active WHERE x.is_active),
bid AS (SELECT group_company_cd, source_brand_id, arg_min(g_brand_id, map_id) g_brand_id, arg_min(g_brand_cd, map_id) g_brand_cd, arg_min(g_brand_nm, map_id) g_brand_nm FROM bx GROUP BY ALL),
bnm AS (SELECT group_company_cd, source_brand_nm, arg_min(g_brand_id, map_id) g_brand_id, arg_min(g_brand_cd, map_id) g_brand_cd, arg_min(g_brand_nm, map_id) g_brand_nm FROM bx WHERE source_brand_nm IS NOT NULL GROUP BY ALL),
br AS (
  SELECT p.file_id, p.line_no, f.company_cd, nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS bi, nullif(regexp_replace(p.brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS bn,
         CASE WHEN nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL THEN a.g_brand_id ELSE b.g_brand_id END AS g_brand_id,
         CASE WHEN nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL THEN a.g_brand_cd ELSE b.g_brand_cd END AS g_brand_cd,
         CASE WHEN nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL THEN a.g_brand_nm ELSE b.g_brand_nm END AS g_brand_nm
  FROM product_feed p LEFT JOIN f USING (file_id)
  LEFT JOIN bid a ON a.group_company_cd = f.company_cd AND a.source_brand_id = nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')
  LEFT JOIN bnm b ON b.group_company_cd = f.company_cd AND nullif(regexp_replace(p.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL AND b.source_brand_nm = nullif(regexp_replace(p.brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')
),
c AS (SELECT b.company_cd, count(*) AS records, count(b.g_brand_id) AS resolved FROM br b JOIN f USING (file_id)
      WHERE b.bi IS NOT NULL OR b.bn IS NOT NULL GROUP BY ALL)
SELECT DISTINCT f.company_cd, coalesce(c.records, 0) AS records, coalesce(c.resolved, 0) AS resolved,
  CASE WHEN coalesce(c.records, 0) > 0 THEN c.resolved / c.records END AS rate
FROM f LEFT JOIN c USING (company_cd)
