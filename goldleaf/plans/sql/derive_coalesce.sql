WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd, file_path, modified_at FROM feed_files), cx AS (SELECT group_company_cd, upper(source_category_1_id) k1, upper(source_category_2_id) k2, upper(source_category_3_id) k3, map_id, g_category_id
       FROM category_crosswalk WHERE is_active),
rl AS (SELECT p.file_id, p.line_no, f.company_cd, upper(nullif(regexp_replace(p.category_1_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) i1, upper(nullif(regexp_replace(p.category_2_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) i2, upper(nullif(regexp_replace(p.category_3_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) i3
       FROM product_feed p LEFT JOIN f USING (file_id)),
lvl AS (SELECT * FROM rl CROSS JOIN (VALUES (1), (2), (3)) n(level)
        WHERE (level = 1 AND i1 IS NOT NULL) OR (level = 2 AND i2 IS NOT NULL) OR (level = 3 AND i3 IS NOT NULL)),
hit AS (
  SELECT l.file_id, l.line_no, l.level, arg_min(x.g_category_id, x.map_id) AS target
  FROM lvl l LEFT JOIN cx x ON x.group_company_cd = l.company_cd AND x.k1 = l.i1
     AND ((l.level < 2 AND x.k2 IS NULL) OR (l.level >= 2 AND x.k2 = l.i2))
     AND ((l.level < 3 AND x.k3 IS NULL) OR (l.level >= 3 AND x.k3 = l.i3))
  GROUP BY ALL
),
sil AS (SELECT h.file_id, h.line_no, h.level, d.g_category_id FROM hit h
        LEFT JOIN category_dim d ON d.g_category_id = h.target AND d.is_active),
leaf AS (
  SELECT p.file_id, p.line_no,
    coalesce(s3.g_category_id, s2.g_category_id, s1.g_category_id) AS g_category_id,
    CASE WHEN s3.g_category_id IS NOT NULL THEN 'CATEGORY_3' WHEN s2.g_category_id IS NOT NULL THEN 'CATEGORY_2'
         WHEN s1.g_category_id IS NOT NULL THEN 'CATEGORY_1' END AS donor_attr_cd,
    s1.g_category_id AS cat1
  FROM product_feed p
  LEFT JOIN sil s1 ON s1.file_id = p.file_id AND s1.line_no = p.line_no AND s1.level = 1
  LEFT JOIN sil s2 ON s2.file_id = p.file_id AND s2.line_no = p.line_no AND s2.level = 2
  LEFT JOIN sil s3 ON s3.file_id = p.file_id AND s3.line_no = p.line_no AND s3.level = 3
)
SELECT file_id, line_no, g_category_id, donor_attr_cd, CASE WHEN g_category_id IS NULL THEN 'WARN' ELSE 'OK' END AS grade FROM leaf
