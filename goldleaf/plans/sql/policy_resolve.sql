WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd, file_path, modified_at FROM feed_files), bx AS (SELECT x.group_company_cd, x.source_brand_id, x.source_brand_nm, x.map_id, d.g_brand_id, d.g_brand_cd, d.g_brand_nm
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
), cx AS (SELECT group_company_cd, upper(source_category_1_id) k1, upper(source_category_2_id) k2, upper(source_category_3_id) k3, map_id, g_category_id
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
),
u AS (
  SELECT file_id, line_no, 'GP_CD' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(gp_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'PRODUCT_CD' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(product_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'PRODUCT_MANAGEMENT_CD' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(product_management_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_1' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(category_1_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_1' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(category_1_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_2' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(category_2_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_2' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(category_2_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_3' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(category_3_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_3' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(category_3_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'BRAND' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'BRAND' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'DISPLAY_PRICE_INCL_TAX' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(display_price_incl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'DISPLAY_PRICE_EXCL_TAX' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(display_price_excl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'NEW_USED_KBN' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(new_used_kbn, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'PURCHASE_DATE' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(purchase_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'CATALOG_DESC' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(catalog_desc, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'DIAL_COLOR' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(dial_color, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'MATERIAL' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(material, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'GENDER' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(gender_1, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'GENDER' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(gender_2, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'SIZE' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(size_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'PURCHASE_RANK' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(purchase_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'PURCHASE_RANK' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(purchase_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'SALES_RANK' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(sales_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
UNION ALL
  SELECT file_id, line_no, 'SALES_RANK' AS attr_cd FROM product_feed WHERE nullif(regexp_replace(sales_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
),
ua AS (SELECT DISTINCT u.file_id, u.line_no, u.attr_cd, f.company_cd, b.g_brand_cd AS sb, d.g_category_cd AS sc
       FROM u LEFT JOIN f USING (file_id) JOIN br b USING (file_id, line_no) JOIN leaf l USING (file_id, line_no)
       LEFT JOIN category_dim d ON d.g_category_id = l.cat1),
cand AS (
  SELECT ua.file_id, ua.line_no, ua.attr_cd, p.policy_id,
    (p.brand_scope IS NOT NULL OR p.category_scope IS NOT NULL) AS scoped,
    coalesce((p.brand_scope IS NULL OR upper(p.brand_scope) = upper(ua.sb)) AND (p.category_scope IS NULL OR upper(p.category_scope) = upper(ua.sc)), false) AS fits,
    (ad.cleanse_phase IS NULL OR ad.cleanse_phase > 10) AS late,
    row_number() OVER (PARTITION BY ua.file_id, ua.line_no, ua.attr_cd ORDER BY p.step_no = 0, p.step_no, p.policy_id) AS rk
  FROM ua JOIN cleanse_policies p ON p.is_active AND p.attr_cd = ua.attr_cd AND (p.gp_scope IS NULL OR p.gp_scope = ua.company_cd)
  LEFT JOIN attr_definitions ad ON ad.attr_cd = ua.attr_cd AND ad.is_active
),
pick AS (
  SELECT file_id, line_no, attr_cd,
    coalesce(arg_min(policy_id, rk) FILTER (WHERE scoped AND fits AND late), arg_max(policy_id, rk) FILTER (WHERE NOT scoped)) AS policy_id
  FROM cand GROUP BY ALL
)
SELECT ua.file_id, ua.line_no, ua.attr_cd, pick.policy_id, CASE WHEN pick.policy_id IS NULL THEN 'MISSING_CLEANSE_POLICY' END AS reason
FROM ua LEFT JOIN pick USING (file_id, line_no, attr_cd)
