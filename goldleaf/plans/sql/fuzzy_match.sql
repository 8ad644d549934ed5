WITH b AS (SELECT g_brand_id, upper(g_brand_nm) AS nm FROM brand_dim WHERE is_active),
r AS (SELECT file_id, line_no, upper(regexp_replace(brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS lb FROM product_feed WHERE nullif(regexp_replace(brand_nm, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL),
labels AS (SELECT DISTINCT lb FROM r),
best AS (
  SELECT lb, arg_min(g_brand_id, d * 1000000000 + g_brand_id) AS g_brand_id, min(d) AS distance
  FROM (SELECT l.lb, b.g_brand_id, levenshtein(l.lb, b.nm) AS d FROM labels l, b WHERE abs(length(l.lb) - length(b.nm)) <= 1)
  WHERE d <= 1 GROUP BY lb
)
SELECT r.file_id, r.line_no, best.g_brand_id, CAST(best.distance AS INTEGER) AS distance FROM r LEFT JOIN best USING (lb)
