-- uses: export_plays, catalog_plays
SELECT (SELECT count(*) FROM music_plays) + row_number() OVER (ORDER BY file_id, file_pos) AS listen_id,
       listener_id, strftime(played_at, '%Y%m%d')::INT AS date_key, track_id, artist_id, album_id,
       played_at, ms_played,
       NOT EXISTS (FROM catalog_plays o WHERE o.track_id = p.track_id) AS new_track,
       c.artist_id IS NOT NULL
           AND NOT EXISTS (FROM catalog_plays o WHERE o.artist_id = c.artist_id) AS new_artist,
       c.album_id IS NOT NULL
           AND NOT EXISTS (FROM catalog_plays o WHERE o.album_id = c.album_id) AS new_album
FROM export_plays p
ANTI JOIN play_history USING (file_id)
LEFT JOIN catalog_cache c ON lookup_key = track_id
