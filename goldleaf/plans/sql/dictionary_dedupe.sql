SELECT g_brand_cd, min(g_brand_id) AS kept_id, count(*) - 1 AS dup_count FROM brand_dim GROUP BY g_brand_cd
