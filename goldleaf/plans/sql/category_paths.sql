WITH paths AS (
  WITH RECURSIVE walk(g_category_id, path, nxt, steps) AS (
    SELECT g_category_id, [g_category_id], g_category_id_parent, 0 FROM category_dim
    UNION ALL
    SELECT w.g_category_id, list_prepend(d.g_category_id, w.path), d.g_category_id_parent, w.steps + 1
    FROM walk w JOIN category_dim d ON d.g_category_id = w.nxt
    WHERE NOT list_contains(w.path, d.g_category_id)
  )
  SELECT w.g_category_id, w.path, len(w.path) AS depth,
    w.nxt IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_dim d WHERE d.g_category_id = w.nxt) AS broken
  FROM walk w
  WHERE w.nxt IS NULL OR NOT EXISTS (SELECT 1 FROM category_dim d WHERE d.g_category_id = w.nxt AND NOT list_contains(w.path, d.g_category_id))
)
SELECT g_category_id, path, CAST(depth AS INTEGER) AS depth, broken FROM paths
