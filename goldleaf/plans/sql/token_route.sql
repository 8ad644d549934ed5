WITH f AS (SELECT DISTINCT file_id, regexp_replace(group_company_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_cd, file_path, modified_at FROM feed_files),
items AS (SELECT g_list_item_id, g_item_cd FROM list_items WHERE is_active AND g_list_group_cd = 'COLOR'),
tok AS (
  SELECT '' AS company_cd, lower(g_item_cd) AS lt, length(g_item_cd) AS len, g_list_item_id AS item_id, g_item_cd FROM items
  UNION ALL
  SELECT x.group_company_cd, lower(x.source_attr_nm), length(x.source_attr_nm), i.g_list_item_id, i.g_item_cd
  FROM attr_crosswalk x JOIN items i USING (g_list_item_id)
  WHERE x.is_active AND x.g_list_group_cd = 'COLOR' AND x.source_attr_nm IS NOT NULL AND length(x.source_attr_nm) > 0
),
rec AS (SELECT p.file_id, p.line_no, f.company_cd, nullif(regexp_replace(p.dial_color, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS txt FROM product_feed p LEFT JOIN f USING (file_id)
        WHERE nullif(regexp_replace(p.dial_color, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NOT NULL),
cands AS (
  SELECT r.file_id, r.line_no, pos.i AS pos, t.len, t.item_id, t.g_item_cd
  FROM rec r, range(1, length(r.txt) + 1) pos(i), tok t
  WHERE (t.company_cd = '' OR t.company_cd = r.company_cd) AND lower(substr(r.txt, CAST(pos.i AS INTEGER), t.len)) = t.lt
),
best AS (SELECT file_id, line_no, pos, max(len) AS len, arg_min(g_item_cd, (-len) * 1000000000 + item_id) AS g_item_cd FROM cands GROUP BY ALL),
scan AS (
  WITH RECURSIVE s(file_id, line_no, txt, pos, seq, leftover, g_item_cd, hit) AS (
    SELECT file_id, line_no, txt, 1, 0, '', CAST(NULL AS VARCHAR), false FROM rec
    UNION ALL
    SELECT s.file_id, s.line_no, s.txt, s.pos + coalesce(b.len, 1), s.seq + CASE WHEN b.len IS NULL THEN 0 ELSE 1 END,
      s.leftover || CASE WHEN b.len IS NULL THEN substr(s.txt, CAST(s.pos AS INTEGER), 1) ELSE '' END, b.g_item_cd, b.len IS NOT NULL
    FROM s LEFT JOIN best b ON b.file_id = s.file_id AND b.line_no = s.line_no AND b.pos = s.pos
    WHERE s.pos <= length(s.txt)
  )
  SELECT * FROM s
),
fin AS (SELECT file_id, line_no, arg_max(leftover, pos) AS leftover, max(seq) AS n FROM scan GROUP BY ALL)
SELECT s.file_id, s.line_no, CAST(s.seq AS INTEGER) AS token_seq, s.g_item_cd, nullif(fin.leftover, '') AS unmatched, 'OK' AS grade
FROM scan s JOIN fin USING (file_id, line_no) WHERE s.hit
UNION ALL
SELECT file_id, line_no, 0, NULL, nullif(leftover, ''), 'WARN' FROM fin WHERE n = 0
