WITH aud AS (
  SELECT f.file_id, f.file_path, f.modified_at, f.listed_at, regexp_replace(f.group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd,
         upper(f.target_entity) AS entity,
         CASE
           WHEN nullif(regexp_replace(f.group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL THEN 'MISSING_COLUMN'
           WHEN c.group_company_cd IS NULL OR NOT c.is_active OR c.group_company_nm IS NULL THEN 'MAPPING_NOT_FOUND'
           WHEN upper(f.target_entity) NOT IN ('PRODUCT', 'EVENT') THEN 'INVALID_INPUT'
           WHEN starts_with(upper(f.head_hex), 'FFFE')
             OR (starts_with(upper(f.head_hex), 'EFBBBF')
                 AND replace(upper(c.import_charset), '_', '-') IS NOT NULL
                 AND replace(upper(c.import_charset), '_', '-') <> 'UTF-8') THEN 'INVALID_ENCODING'
           WHEN f.first_line_blank OR f.size_bytes = 0 THEN 'PARSE_FAILED'
           WHEN (upper(f.target_entity) = 'PRODUCT' AND f.column_count < 26)
             OR (upper(f.target_entity) = 'EVENT' AND f.column_count < 7) THEN 'MISSING_COLUMN'
         END AS error_cd
  FROM (SELECT DISTINCT * FROM feed_files) f
  LEFT JOIN companies c ON c.group_company_cd = regexp_replace(f.group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
r AS (SELECT p.* FROM product_feed p JOIN aud a USING (file_id) WHERE a.error_cd IS NULL AND a.entity = 'PRODUCT'),
u AS (
  SELECT r.file_id, r.line_no, 'CATEGORY_1' AS attr_cd, nullif(regexp_replace(r.category_1_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, nullif(regexp_replace(r.category_1_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'CATEGORY_2' AS attr_cd, nullif(regexp_replace(r.category_2_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, nullif(regexp_replace(r.category_2_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'CATEGORY_3' AS attr_cd, nullif(regexp_replace(r.category_3_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, nullif(regexp_replace(r.category_3_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'BRAND' AS attr_cd, nullif(regexp_replace(r.brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, nullif(regexp_replace(r.brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'GENDER' AS attr_cd, nullif(regexp_replace(r.gender_1, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, nullif(regexp_replace(r.gender_2, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'PURCHASE_RANK' AS attr_cd, nullif(regexp_replace(r.purchase_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, nullif(regexp_replace(r.purchase_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'SALES_RANK' AS attr_cd, nullif(regexp_replace(r.sales_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, nullif(regexp_replace(r.sales_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'GP_CD' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.gp_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'PRODUCT_CD' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.product_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'PRODUCT_MANAGEMENT_CD' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.product_management_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'DISPLAY_PRICE_INCL_TAX' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.display_price_incl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'DISPLAY_PRICE_EXCL_TAX' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.display_price_excl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'PURCHASE_DATE' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.purchase_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'CATALOG_DESC' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.catalog_desc, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'DIAL_COLOR' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.dial_color, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'MATERIAL' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.material, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'SIZE' AS attr_cd, CAST(NULL AS VARCHAR) AS source_id, nullif(regexp_replace(r.size_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_label FROM r
UNION ALL
  SELECT r.file_id, r.line_no, 'NEW_USED_KBN' AS attr_cd, nullif(regexp_replace(r.new_used_kbn, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS source_id, CAST(NULL AS VARCHAR) AS source_label FROM r
)
SELECT file_id, line_no, attr_cd, CAST(1 AS SMALLINT) AS attr_seq, source_id, source_label
FROM u WHERE source_id IS NOT NULL OR source_label IS NOT NULL
