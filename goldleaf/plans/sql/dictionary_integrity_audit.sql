SELECT 'brand_dim' AS table_name, 'dup_code' AS rule, g_brand_id AS row_id FROM brand_dim b
  WHERE is_active AND g_brand_id > (SELECT min(g_brand_id) FROM brand_dim c WHERE c.is_active AND c.g_brand_cd = b.g_brand_cd)
UNION SELECT 'brand_crosswalk', 'dangling', map_id FROM brand_crosswalk x
  WHERE is_active AND (g_brand_id IS NULL OR NOT EXISTS (SELECT 1 FROM brand_dim d WHERE d.g_brand_id = x.g_brand_id))
UNION SELECT 'brand_crosswalk', 'dup_source', map_id FROM brand_crosswalk x
  WHERE is_active AND map_id > (SELECT min(map_id) FROM brand_crosswalk y WHERE y.is_active AND y.group_company_cd = x.group_company_cd AND y.source_brand_id = x.source_brand_id)
UNION SELECT 'category_dim', 'dangling', g_category_id FROM category_dim c
  WHERE g_category_id_parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_dim d WHERE d.g_category_id = c.g_category_id_parent)
UNION SELECT 'category_crosswalk', 'dangling', map_id FROM category_crosswalk x
  WHERE NOT EXISTS (SELECT 1 FROM category_dim d WHERE d.g_category_id = x.g_category_id)
UNION SELECT 'attr_crosswalk', 'dangling', map_id FROM attr_crosswalk x
  WHERE NOT EXISTS (SELECT 1 FROM list_items i WHERE i.g_list_item_id = x.g_list_item_id)
