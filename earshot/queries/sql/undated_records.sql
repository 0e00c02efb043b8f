-- uses: music_records
SELECT * EXCLUDE (track_id, played_at) FROM music_records WHERE played_at IS NULL
