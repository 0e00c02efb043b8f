-- uses: best_genres
SELECT track_id, artist_id, coalesce(t.genre, a.genre, 'unknown') AS genre,
       coalesce(t.tag_level, a.tag_level, 'none') AS genre_source
FROM played_tracks
LEFT JOIN best_genres t ON t.tag_level = 'track' AND t.entity_id = track_id
LEFT JOIN best_genres a ON a.tag_level = 'artist' AND a.entity_id = artist_id
