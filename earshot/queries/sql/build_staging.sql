-- uses: played_tracks
SELECT row_number() OVER (ORDER BY file_id, file_pos) AS staging_id, listener_id, t.*,
       played_at, ms_played, shuffled, skipped, reason_start, reason_end, offline
FROM music_plays JOIN played_tracks t USING (track_id)
