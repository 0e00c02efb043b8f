-- uses: needed_keys, cached_keys
SELECT service, lookup_key, CASE WHEN is_null THEN 'cached_null' ELSE 'absent' END AS cache_state
FROM needed_keys LEFT JOIN cached_keys USING (service, lookup_key)
WHERE is_null IS NOT FALSE
