-- uses: build_staging, shown_tracks, shown_tracks_after_lookups
SELECT staging_id AS listen_id, later.* EXCLUDE (genre_name),
       earlier.genre_name AS old_genre_name, later.genre_name
FROM (FROM shown_tracks_after_lookups EXCEPT FROM shown_tracks) AS later
JOIN shown_tracks AS earlier USING (track_id)
JOIN build_staging USING (track_id)
