-- uses: unique_tracks
SELECT (row_number() OVER (ORDER BY file_id, file_pos))::INT AS seen_order,
       track_id, track_name, artist_name
FROM unique_tracks
QUALIFY seen_order <= 50
