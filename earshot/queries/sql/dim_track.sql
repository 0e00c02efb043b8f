-- uses: played_tracks
SELECT track_id, track_uri, coalesce(track_name, 'Unknown') AS track_name, duration_ms,
       popularity, explicit, track_number, disc_number, danceability, energy, valence, tempo,
       loudness, acousticness, instrumentalness, speechiness, liveness, key, mode, artist_id,
       album_id, all_artist_names
FROM played_tracks
