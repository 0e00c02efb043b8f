-- uses: music_plays
WITH instants AS (
    SELECT listener_id, dayofweek(played_at) + 1 AS weekday_order, hour(played_at) AS hour,
           coalesce(sum(ms_played), 0) // 60000 AS minutes
    FROM music_plays
    GROUP BY listener_id, played_at
), grid AS (
    FROM (SELECT DISTINCT listener_id FROM music_plays), range(1, 8) d(weekday_order), range(24) h(hour)
)
SELECT listener_id, weekday_order::INT AS weekday_order,
       dayname(DATE '2022-12-31' + weekday_order::INT) AS weekday_name, hour,
       coalesce(sum(minutes), 0)::BIGINT AS minutes
FROM grid LEFT JOIN instants USING (listener_id, weekday_order, hour)
GROUP BY ALL
