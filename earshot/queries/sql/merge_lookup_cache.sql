-- uses: flatten_track_payloads
WITH newest AS (
    SELECT DISTINCT ON (lookup_key) * FROM flatten_track_payloads WHERE usable
    ORDER BY lookup_key, reply_id DESC
)
SELECT lookup_key,
       CASE WHEN lookup_key IN (SELECT lookup_key FROM catalog_cache) THEN 'replaced'
            ELSE 'added' END AS merge_action,
       * EXCLUDE (lookup_key, usable)
FROM newest
UNION ALL BY NAME
SELECT 'kept' AS merge_action, * FROM catalog_cache ANTI JOIN newest USING (lookup_key)
