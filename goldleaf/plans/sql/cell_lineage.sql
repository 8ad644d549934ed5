SELECT file_id, line_no, 1 AS position, 'gp_cd' AS header, gp_cd AS raw_value, nullif(regexp_replace(gp_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'GP_CD' AS attr_cd FROM product_feed WHERE gp_cd IS NOT NULL
UNION ALL
SELECT file_id, line_no, 2 AS position, 'product_cd' AS header, product_cd AS raw_value, nullif(regexp_replace(product_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'PRODUCT_CD' AS attr_cd FROM product_feed WHERE product_cd IS NOT NULL
UNION ALL
SELECT file_id, line_no, 3 AS position, 'product_management_cd' AS header, product_management_cd AS raw_value, nullif(regexp_replace(product_management_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'PRODUCT_MANAGEMENT_CD' AS attr_cd FROM product_feed WHERE product_management_cd IS NOT NULL
UNION ALL
SELECT file_id, line_no, 4 AS position, 'category_1_id' AS header, category_1_id AS raw_value, nullif(regexp_replace(category_1_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'CATEGORY_1' AS attr_cd FROM product_feed WHERE category_1_id IS NOT NULL
UNION ALL
SELECT file_id, line_no, 5 AS position, 'category_1_nm' AS header, category_1_nm AS raw_value, nullif(regexp_replace(category_1_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'CATEGORY_1' AS attr_cd FROM product_feed WHERE category_1_nm IS NOT NULL
UNION ALL
SELECT file_id, line_no, 6 AS position, 'category_2_id' AS header, category_2_id AS raw_value, nullif(regexp_replace(category_2_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'CATEGORY_2' AS attr_cd FROM product_feed WHERE category_2_id IS NOT NULL
UNION ALL
SELECT file_id, line_no, 7 AS position, 'category_2_nm' AS header, category_2_nm AS raw_value, nullif(regexp_replace(category_2_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'CATEGORY_2' AS attr_cd FROM product_feed WHERE category_2_nm IS NOT NULL
UNION ALL
SELECT file_id, line_no, 8 AS position, 'category_3_id' AS header, category_3_id AS raw_value, nullif(regexp_replace(category_3_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'CATEGORY_3' AS attr_cd FROM product_feed WHERE category_3_id IS NOT NULL
UNION ALL
SELECT file_id, line_no, 9 AS position, 'category_3_nm' AS header, category_3_nm AS raw_value, nullif(regexp_replace(category_3_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'CATEGORY_3' AS attr_cd FROM product_feed WHERE category_3_nm IS NOT NULL
UNION ALL
SELECT file_id, line_no, 10 AS position, 'brand_id' AS header, brand_id AS raw_value, nullif(regexp_replace(brand_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'BRAND' AS attr_cd FROM product_feed WHERE brand_id IS NOT NULL
UNION ALL
SELECT file_id, line_no, 11 AS position, 'brand_nm' AS header, brand_nm AS raw_value, nullif(regexp_replace(brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'BRAND' AS attr_cd FROM product_feed WHERE brand_nm IS NOT NULL
UNION ALL
SELECT file_id, line_no, 12 AS position, 'display_price_incl_tax' AS header, display_price_incl_tax AS raw_value, nullif(regexp_replace(display_price_incl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'DISPLAY_PRICE_INCL_TAX' AS attr_cd FROM product_feed WHERE display_price_incl_tax IS NOT NULL
UNION ALL
SELECT file_id, line_no, 13 AS position, 'display_price_excl_tax' AS header, display_price_excl_tax AS raw_value, nullif(regexp_replace(display_price_excl_tax, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'DISPLAY_PRICE_EXCL_TAX' AS attr_cd FROM product_feed WHERE display_price_excl_tax IS NOT NULL
UNION ALL
SELECT file_id, line_no, 14 AS position, 'new_used_kbn' AS header, new_used_kbn AS raw_value, nullif(regexp_replace(new_used_kbn, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'NEW_USED_KBN' AS attr_cd FROM product_feed WHERE new_used_kbn IS NOT NULL
UNION ALL
SELECT file_id, line_no, 15 AS position, 'purchase_date' AS header, purchase_date AS raw_value, nullif(regexp_replace(purchase_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'PURCHASE_DATE' AS attr_cd FROM product_feed WHERE purchase_date IS NOT NULL
UNION ALL
SELECT file_id, line_no, 16 AS position, 'catalog_desc' AS header, catalog_desc AS raw_value, nullif(regexp_replace(catalog_desc, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'CATALOG_DESC' AS attr_cd FROM product_feed WHERE catalog_desc IS NOT NULL
UNION ALL
SELECT file_id, line_no, 17 AS position, 'dial_color' AS header, dial_color AS raw_value, nullif(regexp_replace(dial_color, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'DIAL_COLOR' AS attr_cd FROM product_feed WHERE dial_color IS NOT NULL
UNION ALL
SELECT file_id, line_no, 18 AS position, 'material' AS header, material AS raw_value, nullif(regexp_replace(material, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'MATERIAL' AS attr_cd FROM product_feed WHERE material IS NOT NULL
UNION ALL
SELECT file_id, line_no, 19 AS position, 'gender_1' AS header, gender_1 AS raw_value, nullif(regexp_replace(gender_1, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'GENDER' AS attr_cd FROM product_feed WHERE gender_1 IS NOT NULL
UNION ALL
SELECT file_id, line_no, 20 AS position, 'gender_2' AS header, gender_2 AS raw_value, nullif(regexp_replace(gender_2, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'GENDER' AS attr_cd FROM product_feed WHERE gender_2 IS NOT NULL
UNION ALL
SELECT file_id, line_no, 21 AS position, 'size_text' AS header, size_text AS raw_value, nullif(regexp_replace(size_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'SIZE' AS attr_cd FROM product_feed WHERE size_text IS NOT NULL
UNION ALL
SELECT file_id, line_no, 22 AS position, 'purchase_rank' AS header, purchase_rank AS raw_value, nullif(regexp_replace(purchase_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'PURCHASE_RANK' AS attr_cd FROM product_feed WHERE purchase_rank IS NOT NULL
UNION ALL
SELECT file_id, line_no, 23 AS position, 'purchase_rank_nm' AS header, purchase_rank_nm AS raw_value, nullif(regexp_replace(purchase_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'PURCHASE_RANK' AS attr_cd FROM product_feed WHERE purchase_rank_nm IS NOT NULL
UNION ALL
SELECT file_id, line_no, 24 AS position, 'sales_rank' AS header, sales_rank AS raw_value, nullif(regexp_replace(sales_rank, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'SALES_RANK' AS attr_cd FROM product_feed WHERE sales_rank IS NOT NULL
UNION ALL
SELECT file_id, line_no, 25 AS position, 'sales_rank_nm' AS header, sales_rank_nm AS raw_value, nullif(regexp_replace(sales_rank_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, 'SALES_RANK' AS attr_cd FROM product_feed WHERE sales_rank_nm IS NOT NULL
UNION ALL
SELECT file_id, line_no, 26 AS position, 'image_list' AS header, image_list AS raw_value, nullif(regexp_replace(image_list, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS value, CAST(NULL AS VARCHAR) AS attr_cd FROM product_feed WHERE image_list IS NOT NULL
