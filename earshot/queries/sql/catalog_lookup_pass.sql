-- uses: unique_tracks, flatten_track_payloads
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY reply_id) AS attempt,
           coalesce(http_status NOT IN (429, 500, 502, 503), true) AS ends
    FROM (SELECT DISTINCT reply_id, lookup_key, http_status FROM catalog_replies)
    QUALIFY attempt <= 5
), last_try AS (
    SELECT DISTINCT ON (lookup_key) *
    FROM tries
    ORDER BY lookup_key, ends DESC, CASE WHEN ends THEN attempt ELSE -attempt END
)
SELECT track_id,
       CASE WHEN usable THEN 'found' WHEN http_status = 404 THEN 'not_found'
            ELSE 'error' END AS outcome,
       coalesce(attempt, 0)::INT AS attempts,
       p.* EXCLUDE (reply_id, lookup_key, usable)
FROM unique_tracks
ANTI JOIN catalog_cache c ON c.lookup_key = track_id
LEFT JOIN last_try t ON t.lookup_key = track_id
LEFT JOIN flatten_track_payloads p ON p.reply_id = t.reply_id
