-- uses: music_records
SELECT DISTINCT ON (track_id)
       track_id, track_uri, master_metadata_track_name AS track_name,
       master_metadata_album_artist_name AS artist_name,
       master_metadata_album_album_name AS album_name, file_id, file_pos
FROM music_records
ORDER BY track_id, file_id, file_pos
