SELECT rule_version, released_at FROM cleanse_policies
WHERE is_active AND rule_version IS NOT NULL AND released_at IS NOT NULL ORDER BY released_at DESC, rule_version DESC LIMIT 1
