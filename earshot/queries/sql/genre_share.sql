-- uses: genre_plays
SELECT * EXCLUDE (total), (play_count * 20000 + total) // (2 * total) / 100 AS pct
FROM (
    SELECT listener_id, calendar_year, genre AS track_genre, count(*) AS play_count,
           sum(count(*)) OVER (PARTITION BY listener_id, calendar_year) AS total
    FROM genre_plays
    WHERE genre <> 'unknown'
    GROUP BY listener_id, calendar_year, genre
)
