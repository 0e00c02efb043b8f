-- uses: feature_outcomes
WITH changed AS (
    SELECT track_id AS lookup_key,
           CASE WHEN c.lookup_key IS NULL THEN 'added' ELSE 'filled' END AS merge_action,
           outcome = 'found' AS has_features,
           o.* EXCLUDE (track_id, outcome, attempts)
    FROM feature_outcomes o LEFT JOIN feature_cache c ON c.lookup_key = track_id
    WHERE features IS NULL AND (outcome = 'found' OR outcome = 'not_found' AND c.lookup_key IS NULL)
)
SELECT * FROM changed
UNION ALL
SELECT lookup_key, 'kept', features IS NOT NULL, features.*
FROM feature_cache ANTI JOIN changed USING (lookup_key)
