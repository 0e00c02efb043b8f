-- uses: music_records
SELECT file_id, file_pos, listener_id, track_id, master_metadata_track_name AS track_name,
       played_at, ms_played, shuffle AS shuffled, skipped, reason_start, reason_end, offline
FROM music_records
WHERE played_at IS NOT NULL
