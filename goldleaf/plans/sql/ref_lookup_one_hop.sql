SELECT p.file_id, p.line_no, c.group_company_cd AS value_cd,
  CASE WHEN c.group_company_cd IS NULL THEN 'WARN' ELSE 'OK' END AS grade,
  CASE WHEN c.group_company_cd IS NULL THEN 'REF_NOT_FOUND' END AS reason
FROM product_feed p LEFT JOIN companies c ON c.is_active AND c.group_company_cd = nullif(regexp_replace(p.gp_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')
WHERE nullif(regexp_replace(p.gp_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL
