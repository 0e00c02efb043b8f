-- uses: dim_date
SELECT full_date AS play_date, count(played_at) AS track_count
FROM dim_date LEFT JOIN music_plays ON played_at::DATE = full_date
GROUP BY full_date
