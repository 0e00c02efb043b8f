-- uses: music_plays
SELECT listener_id, min(played_at) AS session_start, max(played_at) AS session_end,
       count(*) AS play_count, coalesce(sum(ms_played), 0)::BIGINT AS ms_played
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY listener_id ORDER BY played_at) AS session_no
    FROM (
        SELECT *, played_at - lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS pause
        FROM music_plays
    )
)
GROUP BY listener_id, session_no
