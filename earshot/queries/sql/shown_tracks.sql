-- uses: dim_track, track_final_genre
SELECT track_id, track_name, dim_track.artist_id, artist_name, album_id, energy, genre AS genre_name
FROM dim_track
JOIN track_final_genre USING (track_id)
LEFT JOIN (
    SELECT t.artist_id AS credited,
           coalesce(first(t.artist_name ORDER BY file_id, file_pos), 'Unknown') AS artist_name
    FROM music_plays JOIN played_tracks t USING (track_id)
    GROUP BY credited
) ON credited = dim_track.artist_id
