-- uses: genre_plays
SELECT calendar_year::VARCHAR AS year_label, genre_bucket AS bucket_label,
       coalesce(offline::VARCHAR, 'unknown') AS offline_label, count(*) AS play_count,
       sum(ms)::BIGINT AS ms_played, count(*) FILTER (is_skip) AS skips,
       count(DISTINCT track_id) AS tracks, count(DISTINCT listener_id) AS listeners
FROM genre_plays
GROUP BY CUBE (year_label, bucket_label, offline_label)
HAVING play_count > 0
