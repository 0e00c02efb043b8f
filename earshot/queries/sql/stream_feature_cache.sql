-- uses: flatten_feature_payloads
WITH answered AS (
    SELECT DISTINCT ON (track_id) track_id AS lookup_key, reply_id, true AS has_features,
           * EXCLUDE (reply_id, track_id, requested)
    FROM flatten_feature_payloads
    WHERE requested
    ORDER BY track_id, reply_id DESC
), all_keys AS (
    SELECT lookup_key FROM feature_cache
    UNION
    SELECT unnest(requested_ids) FROM readable_feature_replies
)
SELECT * FROM answered
UNION ALL
SELECT lookup_key, NULL, features IS NOT NULL, features.*
FROM all_keys ANTI JOIN answered USING (lookup_key) LEFT JOIN feature_cache USING (lookup_key)
WHERE lookup_key IS NOT NULL
