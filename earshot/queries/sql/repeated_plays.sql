-- uses: music_plays
SELECT listener_id, track_id, played_at, ms_played, count(*) AS copies,
       count(DISTINCT file_id) AS files, min(file_id) AS first_file_id,
       first(file_pos ORDER BY file_id, file_pos) AS first_file_pos,
       coalesce(ms_played, 0) * (count(*) - 1) AS excess_ms
FROM music_plays
GROUP BY listener_id, track_id, played_at, ms_played
HAVING copies > 1
