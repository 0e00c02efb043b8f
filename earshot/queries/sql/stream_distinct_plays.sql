-- uses: music_plays
SELECT DISTINCT listener_id, track_id, played_at, ms_played FROM music_plays
