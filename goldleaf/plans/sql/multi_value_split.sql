WITH s AS (SELECT file_id, line_no, list_filter(list_transform(string_split(material, '/'), lambda x: nullif(regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')), lambda x: x IS NOT NULL) AS parts
  FROM product_feed WHERE material IS NOT NULL)
SELECT file_id, line_no, CAST(generate_subscripts(parts, 1) AS INTEGER) AS attr_seq, unnest(parts) AS value FROM s
