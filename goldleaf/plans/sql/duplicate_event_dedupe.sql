SELECT file_id, line_no, count(*) AS copies FROM stock_event_feed GROUP BY file_id, line_no HAVING count(*) > 1
