-- uses: build_staging, dim_genre
SELECT staging_id AS listen_id, listener_id, strftime(played_at, '%Y%m%d')::INT AS date_key,
       track_id, s.artist_id, album_id, played_at, ms_played, shuffled, skipped, reason_start,
       reason_end, offline, genre_id, genre_name
FROM build_staging s
JOIN track_final_genre USING (track_id)
JOIN dim_genre ON genre_name = genre
