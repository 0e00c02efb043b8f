SELECT 'catalog' AS service, lookup_key, false AS is_null FROM catalog_cache
UNION ALL SELECT 'features', lookup_key, features IS NULL FROM feature_cache
UNION ALL SELECT 'tags', lookup_key, track_tags IS NULL AND artist_tags IS NULL FROM tag_cache
