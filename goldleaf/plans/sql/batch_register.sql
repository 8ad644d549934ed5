SELECT file_path || '|' || strftime(modified_at, '%Y-%m-%d %H:%M:%S.%f') AS batch_key,
       min(file_id) AS file_id, file_path, modified_at, 'RUNNING' AS status
FROM feed_files GROUP BY file_path, modified_at
