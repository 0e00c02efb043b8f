-- uses: music_plays
WITH calendar AS (
    SELECT listener_id,
           unnest(generate_series(min(played_at)::DATE, max(played_at)::DATE, INTERVAL 1 DAY))::DATE
               AS play_date
    FROM music_plays
    GROUP BY listener_id
), counts AS (
    SELECT listener_id, played_at::DATE AS play_date, count(*) AS plays FROM music_plays GROUP BY ALL
)
SELECT listener_id, play_date, coalesce(plays, 0) AS track_count,
       avg(track_count) OVER (PARTITION BY listener_id ORDER BY play_date ROWS 29 PRECEDING)
           AS rolling_30d
FROM calendar LEFT JOIN counts USING (listener_id, play_date)
