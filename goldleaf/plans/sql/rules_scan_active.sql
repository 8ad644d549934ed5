SELECT 'brand_crosswalk' AS table_name, map_id FROM brand_crosswalk WHERE is_active AND group_company_cd = 'C01'
UNION ALL SELECT 'category_crosswalk', map_id FROM category_crosswalk WHERE is_active AND group_company_cd = 'C01'
UNION ALL SELECT 'attr_crosswalk', map_id FROM attr_crosswalk WHERE is_active AND group_company_cd = 'C01'
