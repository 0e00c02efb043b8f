-- uses: unique_tracks, top_tags
WITH tries AS (
    SELECT *
    FROM (
        SELECT DISTINCT reply_id, lower(artist_name) AS artist, lower(track_name) AS track, error_text
        FROM tag_replies
    )
    QUALIFY row_number() OVER (PARTITION BY artist, track ORDER BY reply_id) <= 3
), answers AS (
    SELECT DISTINCT ON (artist, track) artist, track, coalesce(t.top_tags, []) AS tags
    FROM tries LEFT JOIN top_tags t USING (reply_id)
    WHERE error_text IS NULL OR error_text ILIKE '%not found%' OR error_text ILIKE '%invalid%'
    ORDER BY artist, track, reply_id
), asked AS (
    SELECT DISTINCT ON (lookup_key) lower(artist_name || '||' || track_name) AS lookup_key,
           lower(artist_name) AS artist, lower(track_name) AS track
    FROM unique_tracks
    WHERE lookup_key IS NOT NULL
    ORDER BY lookup_key, file_id, file_pos
)
SELECT lookup_key,
       CASE WHEN t.tags IS NULL OR a.tags IS NULL THEN 'error' ELSE 'found' END AS outcome,
       CASE outcome WHEN 'found' THEN t.tags ELSE [] END AS track_tags,
       CASE outcome WHEN 'found' THEN a.tags ELSE [] END AS artist_tags
FROM asked k
ANTI JOIN tag_cache USING (lookup_key)
LEFT JOIN answers t ON t.artist = k.artist AND t.track = k.track
LEFT JOIN answers a ON a.artist = k.artist AND a.track IS NULL
