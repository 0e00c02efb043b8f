-- uses: music_plays
SELECT p.* EXCLUDE (track_name), c.*, year(played_at)::INT AS calendar_year,
       coalesce(ms_played, 0) AS ms, coalesce(reason_end = 'fwdbtn', false) AS is_skip
FROM music_plays p LEFT JOIN catalog_cache c ON lookup_key = track_id
