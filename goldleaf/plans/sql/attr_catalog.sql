SELECT attr_cd, data_type, is_golden_product, is_golden_eav FROM attr_definitions WHERE is_active
ORDER BY cleanse_phase ASC NULLS LAST, attr_sort_no, attr_cd LIMIT 20
