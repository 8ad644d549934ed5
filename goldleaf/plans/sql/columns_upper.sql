SELECT file_id, line_no, upper(product_management_cd) AS product_management_cd, upper(category_1_id) AS category_1_id, upper(brand_nm) AS brand_nm FROM product_feed
