-- uses: music_plays
-- Rounding is done in integers: a hundredth of a minute is 600 ms.
SELECT listener_id, year(played_at)::INT AS calendar_year, month(played_at)::INT AS calendar_month,
       date_trunc('month', played_at)::DATE AS period, count(*) AS play_count,
       sign(sum(ms_played)) * ((abs(sum(ms_played)) + 300) // 600) / 100 AS minutes_listened
FROM music_plays
GROUP BY ALL
