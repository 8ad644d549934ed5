WITH ev AS (SELECT DISTINCT * FROM stock_event_feed), f AS (SELECT DISTINCT file_id, group_company_cd FROM feed_files)
SELECT ev.file_id, ev.line_no, ev.file_id || ':' || ev.line_no AS idem_key, f.group_company_cd AS source_company_cd,
  CASE WHEN nullif(regexp_replace(ev.product_cd, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL THEN NULL ELSE ev.product_cd END AS product_cd_raw,
  CASE WHEN nullif(regexp_replace(ev.store_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL THEN NULL ELSE ev.store_id END AS store_id_raw,
  CASE WHEN nullif(regexp_replace(ev.event_ts, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL THEN NULL ELSE ev.event_ts END AS event_ts_raw,
  CASE WHEN nullif(regexp_replace(ev.event_kind, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL THEN NULL ELSE ev.event_kind END AS event_kind_raw,
  CASE WHEN nullif(regexp_replace(ev.qty, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') IS NULL THEN NULL ELSE ev.qty END AS qty_raw
FROM ev LEFT JOIN f USING (file_id)
