-- uses: music_plays
SELECT listener_id, played_at, (coalesce(sum(ms_played), 0) // 60000)::BIGINT AS minutes_listened,
       hour(played_at)::INT AS play_hour, dayname(played_at) AS weekday_name
FROM music_plays
GROUP BY ALL
