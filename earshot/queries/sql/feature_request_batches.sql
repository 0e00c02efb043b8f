-- uses: unique_tracks
SELECT (place - 1) // 40 + 1 AS batch_no, count(*)::INT AS id_count,
       string_agg(track_id, ',' ORDER BY place) AS ids
FROM (
    SELECT track_id, row_number() OVER (ORDER BY file_id, file_pos) AS place
    FROM unique_tracks ANTI JOIN feature_cache ON lookup_key = track_id
)
GROUP BY batch_no
