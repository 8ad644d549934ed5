SELECT p.file_id, p.line_no, i.g_list_item_id, i.g_item_cd
FROM product_feed p JOIN list_items i ON i.is_active AND i.g_list_group_cd = 'MATERIAL' AND contains(p.material, i.g_item_label)
WHERE p.material IS NOT NULL
