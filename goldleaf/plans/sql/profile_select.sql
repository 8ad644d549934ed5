WITH f AS (SELECT DISTINCT file_id, group_company_cd FROM feed_files),
c AS (SELECT * FROM companies WHERE is_active)
SELECT f.file_id,
       CASE WHEN c.group_company_cd IS NULL THEN NULL
            WHEN replace(upper(coalesce(c.import_charset, 'UTF-8')), '_', '-') IN ('SHIFT-JIS', 'WINDOWS-31J') THEN 'SHIFT_JIS'
            ELSE replace(upper(coalesce(c.import_charset, 'UTF-8')), '_', '-') END AS charset,
       c.delimiter, CAST(c.header_row_index AS INTEGER) AS header_row_index,
       CASE WHEN c.group_company_cd IS NULL THEN 'MAPPING_NOT_FOUND' ELSE 'OK' END AS status
FROM f LEFT JOIN c ON c.group_company_cd = regexp_replace(f.group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
