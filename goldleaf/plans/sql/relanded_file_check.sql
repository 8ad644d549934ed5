WITH f AS (SELECT DISTINCT file_id, file_path, modified_at FROM feed_files WHERE upper(target_entity) = 'PRODUCT'),
prev AS (
  SELECT a.file_id,
         (SELECT b.file_id FROM f b WHERE b.file_path = a.file_path AND b.modified_at < a.modified_at
          ORDER BY b.modified_at DESC, b.file_id LIMIT 1) AS previous_file_id
  FROM f a
),
recs AS (SELECT * EXCLUDE (file_id), file_id FROM product_feed),
diff AS (
  SELECT p.file_id, p.previous_file_id,
    (SELECT count(*) FROM (
       (SELECT * EXCLUDE (file_id) FROM product_feed WHERE file_id = p.file_id
        EXCEPT ALL SELECT * EXCLUDE (file_id) FROM product_feed WHERE file_id = p.previous_file_id)
       UNION ALL
       (SELECT * EXCLUDE (file_id) FROM product_feed WHERE file_id = p.previous_file_id
        EXCEPT ALL SELECT * EXCLUDE (file_id) FROM product_feed WHERE file_id = p.file_id))) AS n
  FROM prev p WHERE p.previous_file_id IS NOT NULL
)
SELECT file_id, previous_file_id, n = 0 AS identical FROM diff
