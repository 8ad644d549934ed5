SELECT 'feed_files' AS table_name, count(*) AS row_count FROM feed_files
UNION ALL SELECT 'product_feed' AS table_name, count(*) AS row_count FROM product_feed
UNION ALL SELECT 'stock_event_feed' AS table_name, count(*) AS row_count FROM stock_event_feed
UNION ALL SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL SELECT 'brand_dim' AS table_name, count(*) AS row_count FROM brand_dim
UNION ALL SELECT 'brand_crosswalk' AS table_name, count(*) AS row_count FROM brand_crosswalk
UNION ALL SELECT 'category_dim' AS table_name, count(*) AS row_count FROM category_dim
UNION ALL SELECT 'category_crosswalk' AS table_name, count(*) AS row_count FROM category_crosswalk
UNION ALL SELECT 'list_items' AS table_name, count(*) AS row_count FROM list_items
UNION ALL SELECT 'attr_crosswalk' AS table_name, count(*) AS row_count FROM attr_crosswalk
UNION ALL SELECT 'attr_definitions' AS table_name, count(*) AS row_count FROM attr_definitions
UNION ALL SELECT 'cleanse_policies' AS table_name, count(*) AS row_count FROM cleanse_policies
