WITH u AS (
  SELECT file_id, line_no, 'GP_CD' AS attr_cd, 0 AS pos, 'gp_cd' AS column_name, nullif(regexp_replace(gp_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'PRODUCT_CD' AS attr_cd, 1 AS pos, 'product_cd' AS column_name, nullif(regexp_replace(product_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'PRODUCT_MANAGEMENT_CD' AS attr_cd, 2 AS pos, 'product_management_cd' AS column_name, nullif(regexp_replace(product_management_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_1' AS attr_cd, 3 AS pos, 'category_1_id' AS column_name, nullif(regexp_replace(category_1_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_1' AS attr_cd, 4 AS pos, 'category_1_nm' AS column_name, nullif(regexp_replace(category_1_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_2' AS attr_cd, 5 AS pos, 'category_2_id' AS column_name, nullif(regexp_replace(category_2_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_2' AS attr_cd, 6 AS pos, 'category_2_nm' AS column_name, nullif(regexp_replace(category_2_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_3' AS attr_cd, 7 AS pos, 'category_3_id' AS column_name, nullif(regexp_replace(category_3_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'CATEGORY_3' AS attr_cd, 8 AS pos, 'category_3_nm' AS column_name, nullif(regexp_replace(category_3_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'BRAND' AS attr_cd, 9 AS pos, 'brand_id' AS column_name, nullif(regexp_replace(brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'BRAND' AS attr_cd, 10 AS pos, 'brand_nm' AS column_name, nullif(regexp_replace(brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'DISPLAY_PRICE_INCL_TAX' AS attr_cd, 11 AS pos, 'display_price_incl_tax' AS column_name, nullif(regexp_replace(display_price_incl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'DISPLAY_PRICE_EXCL_TAX' AS attr_cd, 12 AS pos, 'display_price_excl_tax' AS column_name, nullif(regexp_replace(display_price_excl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'NEW_USED_KBN' AS attr_cd, 13 AS pos, 'new_used_kbn' AS column_name, nullif(regexp_replace(new_used_kbn, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'PURCHASE_DATE' AS attr_cd, 14 AS pos, 'purchase_date' AS column_name, nullif(regexp_replace(purchase_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'CATALOG_DESC' AS attr_cd, 15 AS pos, 'catalog_desc' AS column_name, nullif(regexp_replace(catalog_desc, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'DIAL_COLOR' AS attr_cd, 16 AS pos, 'dial_color' AS column_name, nullif(regexp_replace(dial_color, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'MATERIAL' AS attr_cd, 17 AS pos, 'material' AS column_name, nullif(regexp_replace(material, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'GENDER' AS attr_cd, 18 AS pos, 'gender_1' AS column_name, nullif(regexp_replace(gender_1, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'GENDER' AS attr_cd, 19 AS pos, 'gender_2' AS column_name, nullif(regexp_replace(gender_2, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'SIZE' AS attr_cd, 20 AS pos, 'size_text' AS column_name, nullif(regexp_replace(size_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'PURCHASE_RANK' AS attr_cd, 21 AS pos, 'purchase_rank' AS column_name, nullif(regexp_replace(purchase_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'PURCHASE_RANK' AS attr_cd, 22 AS pos, 'purchase_rank_nm' AS column_name, nullif(regexp_replace(purchase_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'SALES_RANK' AS attr_cd, 23 AS pos, 'sales_rank' AS column_name, nullif(regexp_replace(sales_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
UNION ALL
  SELECT file_id, line_no, 'SALES_RANK' AS attr_cd, 24 AS pos, 'sales_rank_nm' AS column_name, nullif(regexp_replace(sales_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value FROM product_feed
)
SELECT file_id, line_no, attr_cd, arg_min(column_name, pos) AS column_name, arg_min(value, pos) AS value
FROM u WHERE value IS NOT NULL GROUP BY file_id, line_no, attr_cd
