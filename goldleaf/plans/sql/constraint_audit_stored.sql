WITH rec AS (SELECT record_kind AS kind, * FROM master_records),
required AS (
  SELECT kind, record_id, UNNEST(CASE kind
    WHEN 'PRODUCT' THEN [{'c': 'g_product_cd', 'gone': g_product_cd IS NULL}, {'c': 'unit_no', 'gone': unit_no IS NULL}, {'c': 'group_company_id', 'gone': group_company_id IS NULL},
      {'c': 'g_category_id', 'gone': g_category_id IS NULL}, {'c': 'product_status_cd', 'gone': product_status_cd IS NULL}, {'c': 'new_used_kbn_cd', 'gone': new_used_kbn_cd IS NULL},
      {'c': 'upd_at', 'gone': upd_at IS NULL}]
    WHEN 'IDENT' THEN [{'c': 'g_product_id', 'gone': g_product_id IS NULL}, {'c': 'group_company_id', 'gone': group_company_id IS NULL}, {'c': 'upd_at', 'gone': upd_at IS NULL}]
    WHEN 'MODEL' THEN [{'c': 'group_company_id', 'gone': group_company_id IS NULL}, {'c': 'source_product_management_cd', 'gone': source_product_management_cd IS NULL},
      {'c': 'g_category_id', 'gone': g_category_id IS NULL}]
  END) AS col FROM rec
),
repeated AS (
  SELECT 'PRODUCT' AS kind, 'g_product_cd' AS c, record_id, ROW_NUMBER() OVER (PARTITION BY g_product_cd, unit_no ORDER BY record_id) AS n
  FROM rec WHERE kind = 'PRODUCT' AND g_product_cd IS NOT NULL AND unit_no IS NOT NULL
  UNION ALL
  SELECT 'IDENT', 'source_product_cd', record_id, ROW_NUMBER() OVER (PARTITION BY group_company_id, source_product_cd ORDER BY record_id)
  FROM rec WHERE kind = 'IDENT' AND is_active AND group_company_id IS NOT NULL AND source_product_cd IS NOT NULL
)
SELECT kind AS table_name, 'not_null' AS rule, col.c AS column_name, record_id AS row_id, NULL::VARCHAR AS attr_cd, NULL::SMALLINT AS attr_seq FROM required WHERE col.gone
UNION ALL SELECT kind, 'unique', c, record_id, NULL, NULL FROM repeated WHERE n > 1
UNION ALL SELECT kind, 'foreign_key', 'group_company_id', record_id, NULL, NULL FROM rec
  WHERE kind IN ('PRODUCT', 'IDENT') AND group_company_id IS NOT NULL AND group_company_id NOT IN (SELECT group_company_id FROM companies WHERE group_company_id IS NOT NULL)
UNION ALL SELECT kind, 'foreign_key', 'g_brand_id', record_id, NULL, NULL FROM rec
  WHERE kind IN ('PRODUCT', 'MODEL') AND g_brand_id IS NOT NULL AND g_brand_id NOT IN (SELECT g_brand_id FROM brand_dim WHERE g_brand_id IS NOT NULL)
UNION ALL SELECT kind, 'foreign_key', 'g_category_id', record_id, NULL, NULL FROM rec
  WHERE kind IN ('PRODUCT', 'MODEL') AND g_category_id IS NOT NULL AND g_category_id NOT IN (SELECT g_category_id FROM category_dim WHERE g_category_id IS NOT NULL)
UNION ALL SELECT kind, 'foreign_key', 'g_product_id', record_id, NULL, NULL FROM rec
  WHERE kind = 'IDENT' AND g_product_id IS NOT NULL AND g_product_id NOT IN (SELECT record_id FROM rec WHERE kind = 'PRODUCT')
UNION ALL SELECT 'ATTR', 'foreign_key', 'g_product_id', g_product_id, attr_cd, attr_seq FROM master_attrs
  WHERE g_product_id NOT IN (SELECT record_id FROM rec WHERE kind = 'PRODUCT')
UNION ALL SELECT 'ATTR', 'foreign_key', 'attr_cd', g_product_id, attr_cd, attr_seq FROM master_attrs
  WHERE attr_cd NOT IN (SELECT attr_cd FROM attr_definitions WHERE attr_cd IS NOT NULL)
