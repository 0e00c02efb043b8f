-- uses: unique_tracks, flatten_feature_payloads
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY reply_id) AS attempt,
           coalesce(http_status NOT IN (429, 500, 502, 503), false) AS ends
    FROM (SELECT DISTINCT reply_id, unnest(requested_ids) AS track_id, http_status FROM feature_replies)
    QUALIFY attempt <= 4
), last_try AS (
    SELECT DISTINCT ON (track_id) *
    FROM tries
    ORDER BY track_id, ends DESC, CASE WHEN ends THEN attempt ELSE -attempt END
)
SELECT u.track_id,
       CASE WHEN p.track_id IS NOT NULL THEN 'found'
            WHEN t.reply_id IN (SELECT reply_id FROM readable_feature_replies) THEN 'not_found'
            ELSE 'error' END AS outcome,
       coalesce(attempt, 0)::INT AS attempts,
       p.* EXCLUDE (reply_id, track_id, requested)
FROM unique_tracks u
LEFT JOIN last_try t ON t.track_id = u.track_id
LEFT JOIN flatten_feature_payloads p ON p.reply_id = t.reply_id AND p.track_id = u.track_id
