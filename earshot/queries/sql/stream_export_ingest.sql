-- uses: export_plays
SELECT p.*, track_name, artist_id, album_id
FROM export_plays p LEFT JOIN catalog_cache ON lookup_key = track_id
