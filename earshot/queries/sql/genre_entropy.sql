-- uses: genre_plays
SELECT listener_id, calendar_year, count(*) AS play_count, count(DISTINCT genre) AS genres,
       entropy(genre) AS genre_entropy
FROM genre_plays
WHERE genre <> 'unknown'
GROUP BY ALL
