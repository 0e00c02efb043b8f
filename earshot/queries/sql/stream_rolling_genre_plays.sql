-- uses: genre_plays
SELECT played_at::DATE + days::INT AS last_date, genre AS genre_name, count(*) AS play_count,
       sum(ms)::BIGINT AS ms_played
FROM genre_plays, range(30) r(days)
WHERE genre <> 'unknown'
GROUP BY ALL
