WITH f AS (SELECT DISTINCT file_id, group_company_cd FROM feed_files)
SELECT f.file_id,
       CASE WHEN nullif(regexp_replace(f.group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL AND c.is_active AND c.group_company_nm IS NOT NULL
            THEN c.group_company_id END AS group_company_id,
       CASE WHEN nullif(regexp_replace(f.group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL THEN 'MISSING_COLUMN'
            WHEN c.group_company_cd IS NULL OR NOT c.is_active OR c.group_company_nm IS NULL THEN 'MAPPING_NOT_FOUND'
            ELSE 'OK' END AS status
FROM f LEFT JOIN companies c ON c.group_company_cd = regexp_replace(f.group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
