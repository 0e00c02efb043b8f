-- uses: genre_plays
SELECT listener_id, calendar_year, genre_bucket, count(*) AS play_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY listener_id, calendar_year) AS pct
FROM genre_plays
WHERE genre <> 'unknown'
GROUP BY listener_id, calendar_year, genre_bucket
